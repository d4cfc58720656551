SELECT customer_unique_id, product_id, route, stage1_rank, score, rank,
       (h.product_id IS NOT NULL)::INT AS label, r.region
FROM ranked_candidates r
LEFT JOIN holdout_pairs h USING (customer_unique_id, product_id)
WHERE customer_unique_id IN (SELECT customer_unique_id FROM holdout_pairs)
