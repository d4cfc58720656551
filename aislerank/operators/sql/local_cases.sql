SELECT if(route = 'hybrid_only', 'warm', 'cold') AS case_name, feature, customer_unique_id,
       product_id, score, sum(mean_points) OVER (PARTITION BY route) AS base_value, feature_value,
       contribution
FROM contributions
WHERE rank = 1 AND customer_unique_id IN (
    SELECT min(customer_unique_id) FROM scored_candidates WHERE route <> 'global_popularity' GROUP BY route
)
