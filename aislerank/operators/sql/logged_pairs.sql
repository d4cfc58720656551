SELECT DISTINCT customer_unique_id, entry.product_id
FROM (SELECT customer_unique_id, unnest(shown) AS entry FROM serve_log)
WHERE entry.product_id IS NOT NULL
