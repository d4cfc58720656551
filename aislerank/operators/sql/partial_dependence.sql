WITH varied AS (
    SELECT feature, feature_value, ln(score / (1 - score)) - earned AS rest
    FROM contributions
    WHERE feature IN ('p_popularity', 'price_delta', 'distance_km')
), grid AS (
    SELECT feature, step::INT AS step, low + step / 99 * (high - low) AS grid_value, cuts, points
    FROM (
        SELECT feature, quantile_cont(feature_value, 0.05) AS low, quantile_cont(feature_value, 0.95) AS high
        FROM varied
        GROUP BY 1
    ) spans
    JOIN ranker_terms USING (feature)
    CROSS JOIN range(100) AS steps(step)
)
SELECT feature, step, grid_value, avg(1 / (1 + exp(-rest - earned))) AS mean_score
FROM (SELECT *, points[1 + len([cut FOR cut IN cuts IF cut <= grid_value])] AS earned FROM grid) g
JOIN varied USING (feature)
GROUP BY 1, 2, 3
