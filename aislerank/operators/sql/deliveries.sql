SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS is_late,
       floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)
           AS days
FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
