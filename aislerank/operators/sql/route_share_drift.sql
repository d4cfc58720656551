WITH baseline AS (
    SELECT if(route = 'hybrid_only', 'two_stage', route) AS route, share FROM routing_share
), listed AS (
    SELECT DISTINCT week_start,
           unnest([route, 'two_stage', 'regional_popularity', 'global_popularity']) AS route
    FROM weekly_route_counts
)
SELECT week_start, route, coalesce(n_requests, 0) AS n_requests, coalesce(w.share, 0) AS share,
       coalesce(b.share, 0) AS baseline_share, coalesce(w.share, 0) - coalesce(b.share, 0) AS drift
FROM listed
LEFT JOIN weekly_route_counts w USING (week_start, route)
LEFT JOIN baseline b USING (route)
