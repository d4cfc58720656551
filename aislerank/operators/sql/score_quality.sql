SELECT count(*) AS n, count(*) FILTER (label = 1) AS n_pos,
       (
           SELECT avg((sign(p.score - q.score) + 1) / 2)
           FROM logged_candidates p
           CROSS JOIN logged_candidates q
           WHERE p.label = 1 AND q.label = 0
       ) AS roc_auc,
       avg(precision_from_here) FILTER (label = 1) AS average_precision,
       coalesce(2 * sum(label * selected) / nullif(sum(label + selected), 0), 0) AS f1,
       (avg(selected) FILTER (label = 1) + 1 - avg(selected) FILTER (label = 0)) / 2 AS balanced_accuracy
FROM (
    SELECT label, (score >= 0.272046)::INT AS selected,
           avg(label) OVER (ORDER BY score DESC) AS precision_from_here
    FROM logged_candidates
)
