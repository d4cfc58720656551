WITH capped AS (
    SELECT *, least(median_price, quantile_cont(median_price, 0.99) OVER ()) AS median_price_w
    FROM clean_products
    JOIN product_sales_stats USING (product_id)
), edges AS (
    SELECT DISTINCT round(edge, 6) AS edge
    FROM (
        SELECT unnest(quantile_cont(median_price_w, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edge FROM capped
    )
), rates AS (
    SELECT category, avg((review_score >= 4)::INT) AS rate
    FROM (SELECT DISTINCT order_id, product_id, category, review_score FROM feature_lines)
    WHERE category IS NOT NULL
    GROUP BY 1
)
SELECT capped.*,
       CASE WHEN median_price_w <> 0 THEN least(mean_freight / median_price_w, 5)
            WHEN mean_freight > 0 THEN 5 END AS freight_ratio,
       CASE WHEN median_price_w IS NOT NULL THEN
           greatest((SELECT count(*) FROM edges WHERE edge < round(median_price_w, 6)) - 1, 0)
       END::INT AS price_band,
       coalesce(rate, (SELECT avg(rate) FROM rates)) AS category_satisfaction_rate
FROM capped
LEFT JOIN rates USING (category)
