SELECT customer_unique_id, product_id, route, stage1_rank, score,
       row_number() OVER (
           PARTITION BY customer_unique_id ORDER BY round(score, 9) DESC, product_id
       )::INT AS rank,
       coalesce(g.region, 'unknown') AS region
FROM (
    SELECT customer_unique_id, product_id, 1 / (1 + exp(-sum(earned))) AS score
    FROM earned_points
    GROUP BY 1, 2
) s
JOIN routed_candidates USING (customer_unique_id, product_id)
LEFT JOIN customer_geo g USING (customer_unique_id)
