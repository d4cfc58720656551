SELECT population, penalty, customer_unique_id, product_id, score, label,
       coalesce(p.pop_pct, 0) AS pop_pct, score - penalty * coalesce(p.pop_pct, 0) AS adjusted_score,
       row_number() OVER (
           PARTITION BY population, penalty, customer_unique_id
           ORDER BY round(score - penalty * coalesce(p.pop_pct, 0), 9) DESC, product_id
       )::INT AS rank
FROM audited_candidates
CROSS JOIN (SELECT unnest([0, 0.02, 0.05, 0.1, 0.2, 0.4])::DOUBLE AS penalty)
LEFT JOIN product_popularity p USING (product_id)
QUALIFY rank <= 10
