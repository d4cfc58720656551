SELECT customer_unique_id, rank, product_id, score, pop_pct, adjusted_score
FROM penalised_lists
WHERE population = 'logged' AND penalty = 0.4
