SELECT product_id, coalesce(t.product_category_name_english, native) AS category,
       coalesce(COLUMNS('_(lenght|qty|g|cm)$'), median(COLUMNS('_(lenght|qty|g|cm)$')) OVER ()) AS "\0"
FROM (SELECT *, coalesce(product_category_name, 'unknown') AS native FROM products) p
LEFT JOIN category_translation t ON t.product_category_name = native
