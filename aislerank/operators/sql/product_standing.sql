SELECT product_id, pop_pct, is_head, coalesce(is_small, false) AS is_small_sold
FROM product_popularity
JOIN product_sales_stats USING (product_id)
LEFT JOIN seller_features ON seller_id = main_seller_id
