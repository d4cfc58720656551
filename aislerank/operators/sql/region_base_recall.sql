WITH bought AS (
    SELECT coalesce(g.region, 'unknown') AS region, count(DISTINCT customer_unique_id) AS n_persons,
           count(*) AS n_purchases
    FROM holdout_pairs
    LEFT JOIN customer_geo g USING (customer_unique_id)
    GROUP BY 1
), offered AS (
    SELECT coalesce(g.region, 'unknown') AS region, count(*) AS n_pairs, count(h.product_id) AS n_pos
    FROM candidate_lists
    LEFT JOIN customer_geo g USING (customer_unique_id)
    LEFT JOIN holdout_pairs h USING (customer_unique_id, product_id)
    GROUP BY 1
)
SELECT *, n_pos / n_pairs AS base_rate, n_pos / n_purchases AS stage1_recall
FROM bought
JOIN offered USING (region)
