-- Every cell of the nine raw tables as text, with the type of its column.
WITH documents AS (
    SELECT 'market_orders' AS table_name, to_json(t) AS document FROM market_orders t
    UNION ALL SELECT 'order_customers', to_json(t) FROM order_customers t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM order_reviews t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'sellers', to_json(t) FROM sellers t
    UNION ALL SELECT 'geolocation', to_json(t) FROM geolocation t
    UNION ALL SELECT 'category_translation', to_json(t) FROM category_translation t
)
SELECT table_name, column_name, data_type, document ->> column_name AS cell
FROM documents
JOIN information_schema.columns USING (table_name)
