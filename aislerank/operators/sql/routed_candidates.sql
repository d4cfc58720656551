-- The first stage for every id that placed an order or made a request.
WITH cold AS (
    SELECT customer_unique_id,
           if(g.region IN (SELECT list_name FROM popularity_lists), g.region, 'global') AS list_name
    FROM (
        SELECT customer_unique_id FROM order_customers
        UNION
        SELECT customer_unique_id FROM serve_log
    ) ids
    LEFT JOIN customer_geo g USING (customer_unique_id)
    WHERE customer_unique_id NOT IN (SELECT customer_unique_id FROM hybrid_topk)
)
SELECT customer_unique_id, rank - 1 AS stage1_rank, product_id, 'hybrid_only' AS route
FROM hybrid_topk
UNION ALL
SELECT customer_unique_id, rank - 1, product_id,
       if(list_name = 'global', 'global_popularity', 'regional_popularity')
FROM cold
JOIN popularity_lists USING (list_name)
WHERE rank <= 50
