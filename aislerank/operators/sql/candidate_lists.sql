SELECT * FROM routed_candidates
WHERE customer_unique_id IN (SELECT customer_unique_id FROM holdout_pairs)
