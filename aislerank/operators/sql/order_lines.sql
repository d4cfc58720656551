SELECT order_id, product_id, seller_id, count(*) AS quantity, sum(price) AS price,
       sum(freight_value) AS freight_value, avg(i.price) AS unit_price
FROM order_items i
GROUP BY order_id, product_id, seller_id
