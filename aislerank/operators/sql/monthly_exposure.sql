WITH slots AS (
    SELECT strftime(served_at, '%Y-%m') AS served_month, product_id, slot FROM served_slots
), months AS (
    SELECT strftime(served_at, '%Y-%m') AS served_month, count(*) AS n_requests FROM answered_log GROUP BY 1
), exposures AS (
    SELECT served_month, n_requests, product_id, is_small_sold, count(slot) AS exposure,
           sum(count(slot)) OVER (PARTITION BY served_month ORDER BY count(slot), product_id) AS running
    FROM months
    CROSS JOIN product_standing
    LEFT JOIN slots USING (served_month, product_id)
    GROUP BY 1, 2, 3, 4
)
SELECT served_month, n_requests, coalesce(n_places, 0) AS n_slots,
       coalesce((count(*) + 1 - 2 * sum(running) / nullif(sum(exposure), 0)) / count(*), 0) AS gini,
       avg((exposure > 0)::INT) AS coverage,
       sum(if(is_small_sold, exposure, 0)) / n_places AS small_seller_share
FROM exposures
LEFT JOIN (SELECT served_month, count(*) AS n_places FROM slots GROUP BY 1) totals USING (served_month)
GROUP BY served_month, n_requests, n_places
