WITH firsts AS (
    SELECT * FROM answered_log
    WHERE customer_unique_id IN (SELECT customer_unique_id FROM holdout_pairs)
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY served_at, request_id) = 1
), entries AS (
    SELECT customer_unique_id, entry.product_id, request_id, route, max(entry.score) AS score
    FROM (SELECT *, unnest(shown) AS entry FROM firsts)
    WHERE entry.product_id IS NOT NULL AND entry.score IS NOT NULL
    GROUP BY ALL
)
SELECT customer_unique_id, product_id, request_id, route, score,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id)::INT AS rank,
       (h.product_id IS NOT NULL)::INT AS label, coalesce(g.region, 'unknown') AS region
FROM entries
LEFT JOIN holdout_pairs h USING (customer_unique_id, product_id)
LEFT JOIN customer_geo g USING (customer_unique_id)
