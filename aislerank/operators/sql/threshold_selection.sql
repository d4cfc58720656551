WITH steps AS (
    SELECT step::INT AS step, 0.5 + 0.025::DOUBLE * step AS quantile_level,
           quantile_level * (len(scores) - 1) AS place,
           scores[floor(place)::INT + 1] + (place - floor(place))
               * (scores[ceil(place)::INT + 1] - scores[floor(place)::INT + 1]) AS tau
    FROM range(19) AS steps(step)
    CROSS JOIN (SELECT list(score ORDER BY score) AS scores FROM logged_candidates)
), measured AS (
    SELECT step, quantile_level, tau, count(*) FILTER (score >= round(tau, 9)) AS n_selected,
           coalesce(2 * count(*) FILTER (score >= round(tau, 9) AND label = 1)
                    / nullif(n_selected + sum(label), 0), 0) AS f1
    FROM steps
    CROSS JOIN logged_candidates
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, step) = 1 AS chosen FROM measured
