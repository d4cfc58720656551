WITH per_person AS (
    SELECT population, penalty, customer_unique_id, count(*) AS n_places, max(label) AS hit,
           sum(label / log2(rank + 1)) / max(ideal) AS ndcg
    FROM penalised_lists
    JOIN (SELECT customer_unique_id, count(*) AS h FROM holdout_pairs GROUP BY 1) sizes
        USING (customer_unique_id)
    JOIN ideal_gains ON n = least(h, 10)
    GROUP BY 1, 2, 3
), accuracy AS (
    SELECT population, penalty, count(*) AS n_persons, sum(n_places)::BIGINT AS n_slots,
           sum(hit) AS n_hits, avg(hit) AS hit_10, avg(ndcg) AS ndcg_10
    FROM per_person
    GROUP BY 1, 2
), exposures AS (
    SELECT population, penalty, product_id, is_head, is_small_sold, count(rank) AS exposure,
           sum(count(rank)) OVER (
               PARTITION BY population, penalty ORDER BY count(rank), product_id
           ) AS running
    FROM accuracy
    CROSS JOIN product_standing
    LEFT JOIN penalised_lists USING (population, penalty, product_id)
    GROUP BY 1, 2, 3, 4, 5
), spread AS (
    SELECT population, penalty,
           coalesce((count(*) + 1 - 2 * sum(running) / nullif(sum(exposure), 0)) / count(*), 0) AS gini,
           sum(if(is_head, 0, exposure)) / nullif(sum(exposure), 0) AS longtail_share,
           avg((exposure > 0)::INT) AS coverage, sum(if(is_small_sold, exposure, 0)) AS small_slots,
           avg(is_small_sold::INT) AS catalog_small_share
    FROM exposures
    GROUP BY 1, 2
), judged AS (
    SELECT *, small_slots / n_slots AS small_seller_share,
           100 * n_hits >= 95 * first(n_hits) OVER (PARTITION BY population ORDER BY penalty) AS affordable
    FROM accuracy
    JOIN spread USING (population, penalty)
)
SELECT *, penalty = max(if(affordable, penalty, NULL)) OVER (PARTITION BY population) AS chosen
FROM judged
