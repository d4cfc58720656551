SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, customer_unique_id, customer_zip_code_prefix,
       customer_state, r.region
FROM market_orders
LEFT JOIN order_customers USING (customer_id)
LEFT JOIN state_regions r ON r.state = customer_state
WHERE order_status = 'delivered'
