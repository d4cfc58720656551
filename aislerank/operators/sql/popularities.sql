WITH counted AS (
    SELECT basis, product_id, count(customer_unique_id) AS n_buyers
    FROM (VALUES ('feature'), ('split')) AS bases(basis)
    CROSS JOIN products
    LEFT JOIN histories USING (basis, product_id)
    GROUP BY 1, 2
)
SELECT basis, product_id, n_buyers,
       (rank() OVER (PARTITION BY basis ORDER BY n_buyers)
        + (count(*) OVER (PARTITION BY basis, n_buyers) - 1) / 2)
           / count(*) OVER (PARTITION BY basis) AS pop_pct,
       n_buyers > 0 AND n_buyers >= round(
           quantile_cont(nullif(n_buyers, 0)::DOUBLE, 0.9) OVER (PARTITION BY basis), 9
       ) AS is_head
FROM counted
