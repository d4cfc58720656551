-- Whether each of a request's three lists was bought from within a week.
WITH requests AS (
    SELECT request_id, customer_unique_id, served_at, least(coalesce(len(shown), 0), 10) AS n_shown
    FROM answered_log
), slots AS (
    SELECT 'live' AS list_name, request_id, product_id FROM served_slots
    UNION ALL
    SELECT 'shadow', request_id, product_id
    FROM requests
    JOIN two_stage_recommendations USING (customer_unique_id)
    WHERE rank <= n_shown
    UNION ALL
    SELECT 'bestseller', request_id, product_id
    FROM requests
    JOIN popularity_lists p ON p.list_name = 'global' AND rank <= n_shown
), hits AS (
    SELECT DISTINCT list_name, request_id
    FROM slots
    JOIN requests USING (request_id)
    JOIN clean_orders USING (customer_unique_id)
    JOIN order_items USING (order_id, product_id)
    WHERE order_purchase_timestamp >= served_at
      AND order_purchase_timestamp < served_at + INTERVAL 168 HOUR
)
SELECT request_id, customer_unique_id, list_name, hits.request_id IS NOT NULL AS hit
FROM requests
CROSS JOIN (VALUES ('live'), ('shadow'), ('bestseller')) names(list_name)
LEFT JOIN hits USING (request_id, list_name)
