WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY basis, product_id) AS n_buyers FROM histories
)
SELECT basis, a.product_id, b.product_id AS other_product_id, count(*) AS co_buyers,
       count(*) / sqrt(max(a.n_buyers) * max(b.n_buyers)) AS similarity
FROM counted a
JOIN counted b USING (basis, customer_unique_id)
WHERE a.product_id <> b.product_id
GROUP BY 1, 2, 3
