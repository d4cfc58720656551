-- The columns of the decision table that no resampling touches.
WITH persons AS (
    SELECT customer_unique_id, count(*) AS h,
           customer_unique_id IN (SELECT customer_unique_id FROM hybrid_topk) AS is_warm
    FROM holdout_pairs
    GROUP BY 1
), lists AS (
    SELECT 'stage1_only' AS strategy, customer_unique_id, product_id, stage1_rank + 1 AS rank
    FROM candidate_lists
    UNION ALL
    SELECT 'popularity_only', customer_unique_id, product_id, rank
    FROM persons
    CROSS JOIN popularity_lists
    WHERE list_name = 'global'
    UNION ALL
    SELECT 'two_stage', customer_unique_id, product_id, rank FROM scored_candidates
), judged AS (
    SELECT strategy, customer_unique_id, is_warm, (count(t.product_id) > 0)::INT AS hit,
           sum(if(t.product_id IS NULL, 0, 1 / log2(rank + 1))) / max(ideal) AS ndcg
    FROM lists
    JOIN persons USING (customer_unique_id)
    JOIN ideal_gains ON n = least(h, 10)
    LEFT JOIN holdout_pairs t USING (customer_unique_id, product_id)
    WHERE rank <= 10
    GROUP BY 1, 2, 3
)
SELECT strategy, count(*) AS n_persons, avg(hit) AS hit_10, avg(ndcg) AS ndcg_10,
       count(*) FILTER (is_warm) AS n_warm, avg(hit) FILTER (is_warm) AS hit_10_warm,
       avg(hit) - (SELECT avg(hit) FROM judged WHERE strategy = 'stage1_only') AS diff
FROM judged
GROUP BY 1
