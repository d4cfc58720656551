-- The columns of the shadow comparison that no resampling touches.
SELECT coalesce(home, 'all') AS region, list_name, count(*) AS n_requests,
       count(DISTINCT unit) AS n_units, count(*) FILTER (hit) AS n_hits, avg(hit::INT) AS hit_rate,
       count(*) FILTER (hit AND NOT live) AS n_won, count(*) FILTER (live AND NOT hit) AS n_lost,
       avg(hit::INT - live::INT) AS diff
FROM (
    SELECT coalesce(g.region, 'unknown') AS home, list_name, hit,
           bool_or(hit AND list_name = 'live') OVER (PARTITION BY request_id) AS live,
           coalesce('person ' || g.customer_unique_id, 'request ' || request_id) AS unit
    FROM shadow_outcomes
    LEFT JOIN customer_geo g USING (customer_unique_id)
)
GROUP BY list_name, ROLLUP (home)
