-- The two populations of the audits: what was served, and what the rebuilt recommender would serve.
SELECT 'logged' AS population, customer_unique_id, product_id, score, label, c.region
FROM logged_candidates c
UNION ALL
SELECT 'backtest', customer_unique_id, product_id, score, label, c.region FROM scored_candidates c
