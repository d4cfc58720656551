SELECT * FROM (
    SELECT request_id, customer_unique_id, served_at, unnest(shown).product_id AS product_id,
           generate_subscripts(shown, 1) AS slot
    FROM answered_log
)
WHERE slot <= 10 AND product_id IS NOT NULL
