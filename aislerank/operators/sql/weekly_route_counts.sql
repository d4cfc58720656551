SELECT date_trunc('week', served_at)::DATE AS week_start, route, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('week', served_at)::DATE) AS share
FROM answered_log
WHERE route IS NOT NULL
GROUP BY 1, 2
