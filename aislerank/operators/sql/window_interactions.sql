SELECT order_id, product_id, seller_id,
       CASE WHEN order_purchase_timestamp < TIMESTAMP '2018-03-01' THEN 'feature'
            WHEN order_purchase_timestamp < TIMESTAMP '2018-06-01' THEN 'label'
            ELSE 'holdout' END AS window_name,
       customer_unique_id, order_purchase_timestamp, customer_state, customer_zip_code_prefix,
       o.region, quantity, price, freight_value, unit_price
FROM order_lines
JOIN clean_orders o USING (order_id)
WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01'
  AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
