SELECT row_number() OVER (ORDER BY count(*) DESC, product_category_name_english)::INT AS rank,
       product_category_name_english AS category, count(*) AS n_units
FROM order_items
JOIN products USING (product_id)
JOIN category_translation USING (product_category_name)
GROUP BY product_category_name_english
QUALIFY rank <= 20
