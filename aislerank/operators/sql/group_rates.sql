-- The columns of the regional audit that no resampling touches.
WITH grouped AS (
    SELECT population, 'regions' AS grouping_name, c.region AS group_name, round(score, 9) AS score, label
    FROM audited_candidates c
    UNION ALL
    SELECT population, 'merged', if(c.region IN ('North', 'Northeast'), 'N+NE', c.region),
           round(score, 9), label
    FROM audited_candidates c
), aucs AS (
    SELECT population, grouping_name, group_name, avg((sign(p.score - q.score) + 1) / 2) AS area
    FROM grouped p
    JOIN grouped q USING (population, grouping_name, group_name)
    WHERE p.label = 1 AND q.label = 0
    GROUP BY ALL
), rates AS (
    SELECT population, grouping_name, group_name, count(*) AS n, count(*) FILTER (label = 1) AS n_pos,
           avg(label) AS base_rate,
           if(n >= 30, avg((score >= 0.272046)::INT), NULL) AS selection_rate,
           if(n >= 30 AND n_pos >= 20, avg((score >= 0.272046)::INT) FILTER (label = 1), NULL) AS tpr,
           if(n >= 30 AND n_pos >= 20, max(area), NULL) AS auc
    FROM grouped
    LEFT JOIN aucs USING (population, grouping_name, group_name)
    GROUP BY 1, 2, 3
)
SELECT * FROM rates
QUALIFY grouping_name = 'regions'
     OR bool_or(grouping_name = 'regions' AND tpr IS NULL) OVER (PARTITION BY population)
