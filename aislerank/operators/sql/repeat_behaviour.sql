SELECT n_orders, count(*) AS n_persons, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY n_orders DESC) / sum(count(*)) OVER () AS share_at_least
FROM (
    SELECT count(*) AS n_orders
    FROM market_orders
    JOIN order_customers USING (customer_id)
    GROUP BY customer_unique_id
)
GROUP BY n_orders
