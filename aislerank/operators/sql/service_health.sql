SELECT served_at::DATE AS served_day, count(*) AS n_requests,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_errors,
       n_errors / n_requests AS error_rate, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM (SELECT DISTINCT * FROM serve_log)
GROUP BY 1
