SELECT 'price' AS measure, price AS value FROM order_items
UNION ALL SELECT 'freight_value', freight_value FROM order_items
UNION ALL SELECT 'delivery_days', days FROM deliveries
