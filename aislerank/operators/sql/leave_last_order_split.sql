WITH placed AS (
    SELECT order_id, customer_unique_id,
           count(*) OVER (PARTITION BY customer_unique_id) > 1 AND row_number() OVER (
               PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id DESC
           ) = 1 AS is_held
    FROM clean_orders
    WHERE customer_unique_id IS NOT NULL
      AND order_purchase_timestamp >= TIMESTAMP '2017-01-01'
      AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
)
SELECT DISTINCT if(is_held, 'held', 'train') AS side, customer_unique_id, product_id
FROM placed
JOIN order_items USING (order_id)
