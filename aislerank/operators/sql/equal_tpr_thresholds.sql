WITH bought AS (
    SELECT customer_unique_id, product_id FROM purchase_pairs WHERE window_name = 'label'
), fitting AS (
    SELECT c.region, round(score, 9) AS score, (b.product_id IS NOT NULL)::INT AS label
    FROM ranked_candidates c
    LEFT JOIN bought b USING (customer_unique_id, product_id)
    WHERE customer_unique_id IN (SELECT customer_unique_id FROM bought)
), grid AS (
    SELECT j, p.region, scores[(j * len(scores) + 999) // 1000] AS threshold
    FROM range(1, 1001) AS steps(j)
    CROSS JOIN (
        SELECT f.region, list(score ORDER BY score DESC) AS scores FROM fitting f WHERE label = 1 GROUP BY 1
    ) p
), best AS (
    SELECT j
    FROM range(1, 1001) AS steps(j)
    CROSS JOIN fitting
    LEFT JOIN grid USING (j, region)
    GROUP BY j
    ORDER BY sum(label * (score >= coalesce(threshold, 0.272046))::INT) * sum(1 - label)
             - sum((1 - label) * (score >= coalesce(threshold, 0.272046))::INT) * sum(label) DESC, j
    LIMIT 1
), measured AS (
    SELECT c.region, j / 1000 AS target_tpr, coalesce(grid.threshold, 0.272046) AS cutoff, label,
           (round(score, 9) >= 0.272046)::INT AS was, (round(score, 9) >= cutoff)::INT AS becomes
    FROM scored_candidates c
    CROSS JOIN best
    LEFT JOIN grid USING (j, region)
)
SELECT m.region, target_tpr, cutoff AS threshold, count(*) AS n,
       if(n >= 30, avg(was), NULL) AS selection_before,
       if(n >= 30, avg(becomes), NULL) AS selection_after,
       if(n >= 30 AND sum(label) >= 20, avg(was) FILTER (label = 1), NULL) AS tpr_before,
       if(n >= 30 AND sum(label) >= 20, avg(becomes) FILTER (label = 1), NULL) AS tpr_after,
       (SELECT avg(was) FILTER (label = 1) + 1 - avg(was) FILTER (label = 0) FROM measured) / 2
           AS balanced_before,
       (SELECT avg(becomes) FILTER (label = 1) + 1 - avg(becomes) FILTER (label = 0) FROM measured) / 2
           AS balanced_after
FROM measured m
GROUP BY 1, 2, 3
