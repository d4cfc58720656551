SELECT customer_unique_id,
       row_number() OVER (
           PARTITION BY customer_unique_id ORDER BY round(cf, 9) DESC, product_id
       )::INT AS rank,
       product_id, cf AS score
FROM copurchase_scores
WHERE basis = 'feature'
QUALIFY rank <= 50
