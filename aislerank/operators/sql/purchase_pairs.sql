SELECT DISTINCT window_name, customer_unique_id, product_id,
       product_id IN (SELECT product_id FROM products) AS in_catalog
FROM window_interactions
WHERE customer_unique_id IS NOT NULL
