SELECT coalesce(home, 'all') AS region, count(*) AS n_requests, count(*) FILTER (is_hit) AS n_hits,
       avg(is_hit::INT) AS hit_rate
FROM (
    SELECT coalesce(g.region, 'unknown') AS home,
           request_id IN (SELECT request_id FROM online_hits) AS is_hit
    FROM answered_log
    LEFT JOIN customer_geo g USING (customer_unique_id)
)
GROUP BY ROLLUP (home)
