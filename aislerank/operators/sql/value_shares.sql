SELECT dimension, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM (
    SELECT 'order_status' AS dimension, order_status AS value FROM market_orders
    UNION ALL SELECT 'review_score', review_score::VARCHAR FROM order_reviews
    UNION ALL SELECT 'customer_state', customer_state FROM order_customers
    UNION ALL
    SELECT 'region', coalesce(r.region, 'unknown')
    FROM order_customers
    LEFT JOIN state_regions r ON state = customer_state
)
GROUP BY 1, 2
