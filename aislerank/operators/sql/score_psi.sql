WITH scores AS (
    SELECT route, week_start, entry.score, min(week_start) OVER (PARTITION BY route) AS first_week
    FROM (
        SELECT route, date_trunc('week', served_at)::DATE AS week_start, unnest(shown) AS entry
        FROM answered_log
    )
    WHERE route IS NOT NULL AND entry.score IS NOT NULL
), edges AS (
    SELECT route, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM (
        SELECT route, list(score ORDER BY score) AS sorted FROM scores WHERE week_start = first_week GROUP BY 1
    )
), shares AS (
    SELECT route, week_start, bin, count(*) AS n_scores,
           greatest(avg((len([cut FOR cut IN cuts IF cut < score]) = bin)::INT), 0.000001) AS p
    FROM scores
    JOIN edges USING (route)
    CROSS JOIN range(10) AS bins(bin)
    GROUP BY 1, 2, 3
)
SELECT route, week_start, n_scores, sum((p - q) * ln(p / q)) AS psi
FROM (SELECT *, first(p) OVER (PARTITION BY route, bin ORDER BY week_start) AS q FROM shares)
GROUP BY 1, 2, 3
