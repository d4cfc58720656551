WITH measured AS (
    SELECT * FROM order_measures
    UNION ALL
    SELECT 'product_price', median_price FROM product_sales_stats WHERE has_sales = 1
), limits AS (
    SELECT measure, count(*) AS n, quantile_cont(value, 0.25) AS q25, median(value) AS median_value,
           quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.99) AS p99,
           max(value) AS max_value, q75 + 1.5 * (q75 - q25) AS fence
    FROM measured
    GROUP BY 1
)
SELECT limits.*, count(*) FILTER (round(value, 6) > round(fence, 6)) AS n_above_fence,
       avg((round(value, 6) > round(fence, 6))::INT) AS share_above_fence,
       count(*) FILTER (round(value, 6) > round(p99, 6)) AS n_above_p99
FROM limits
JOIN measured USING (measure)
GROUP BY ALL
