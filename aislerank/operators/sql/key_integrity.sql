SELECT *, n_violations = 0 AS passed
FROM (
    SELECT 'order_id_surplus' AS check_name, count(*) - count(DISTINCT order_id) AS n_violations
    FROM market_orders
    UNION ALL
    SELECT 'customer_id_surplus', count(*) - count(DISTINCT customer_id) FROM order_customers
    UNION ALL
    SELECT 'product_id_surplus', count(*) - count(DISTINCT product_id) FROM products
    UNION ALL
    SELECT 'review_id_surplus', count(*) - count(DISTINCT review_id) FROM order_reviews
    UNION ALL
    SELECT 'review_id_repeated', count(*)
    FROM (SELECT review_id FROM order_reviews GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'orders_with_many_reviews', count(*)
    FROM (SELECT order_id FROM order_reviews GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'items_without_order', count(*) FROM order_items ANTI JOIN market_orders USING (order_id)
    UNION ALL
    SELECT 'items_without_product', count(*) FROM order_items ANTI JOIN products USING (product_id)
)
