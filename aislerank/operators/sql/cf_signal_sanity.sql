WITH signals AS (
    SELECT population, ln(1 + coalesce(cf, 0)) AS value
    FROM (
        SELECT 'train_positives' AS population, customer_unique_id, product_id
        FROM purchase_pairs
        WHERE window_name = 'label'
        UNION ALL
        SELECT 'serving_pairs', customer_unique_id, product_id FROM candidate_lists
    ) pairs
    LEFT JOIN (SELECT * FROM copurchase_scores WHERE basis = 'feature') s
        USING (customer_unique_id, product_id)
), spans AS (
    SELECT population, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           if(min(value) = max(value), 1, max(value) - min(value)) AS span,
           avg((value > 0)::INT) AS positive_share
    FROM signals
    GROUP BY 1
), counts AS (
    SELECT population, least(floor(round(50 * (value - low) / span, 9)), 49) AS bin, count(*) AS n
    FROM signals
    JOIN spans USING (population)
    GROUP BY 1, 2
)
SELECT population, bins.bin::INT AS bin, low + bins.bin * span / 50 AS lower_edge,
       coalesce(n, 0) AS n, positive_share
FROM spans
CROSS JOIN range(50) AS bins(bin)
LEFT JOIN counts USING (population, bin)
