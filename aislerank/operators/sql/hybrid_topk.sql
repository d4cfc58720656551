SELECT customer_unique_id,
       row_number() OVER (
           PARTITION BY customer_unique_id ORDER BY round(hybrid, 9) DESC, product_id
       )::INT AS rank,
       product_id, hybrid AS score
FROM catalog_scores
WHERE basis = 'feature'
QUALIFY rank <= 50
