SELECT request_id, order_id, product_id, min(slot)::INT AS slot, served_at, order_purchase_timestamp
FROM clean_orders
JOIN order_items USING (order_id)
JOIN served_slots USING (customer_unique_id, product_id)
WHERE order_purchase_timestamp >= served_at AND order_purchase_timestamp < served_at + INTERVAL 168 HOUR
GROUP BY ALL
