SELECT basis, customer_unique_id, other_product_id AS product_id, sum(similarity) AS cf
FROM histories
JOIN similarities USING (basis, product_id)
GROUP BY 1, 2, 3
