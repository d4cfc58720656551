SELECT customer_unique_id, state, zip_code_prefix, r.region, n_uses
FROM (
    SELECT customer_unique_id, customer_state AS state,
           customer_zip_code_prefix AS zip_code_prefix, count(*) AS n_uses
    FROM order_customers
    GROUP BY ALL
) a
LEFT JOIN state_regions r USING (state)
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY n_uses DESC, state, zip_code_prefix
) = 1
