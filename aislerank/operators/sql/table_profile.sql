SELECT table_name, n_rows, count(*)::INT AS n_columns, n_rows - n_distinct AS duplicate_rows
FROM (
    SELECT 'market_orders' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct
    FROM market_orders t
    UNION ALL SELECT 'order_customers', count(*), count(DISTINCT t) FROM order_customers t
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT t) FROM order_items t
    UNION ALL SELECT 'order_payments', count(*), count(DISTINCT t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', count(*), count(DISTINCT t) FROM order_reviews t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM products t
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT t) FROM sellers t
    UNION ALL SELECT 'geolocation', count(*), count(DISTINCT t) FROM geolocation t
    UNION ALL SELECT 'category_translation', count(*), count(DISTINCT t) FROM category_translation t
) sizes
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows, n_distinct
