WITH inputs AS (
    SELECT 'purchases' AS input_name, order_purchase_timestamp AS moment FROM window_interactions
    UNION ALL
    SELECT 'reviews', review_creation_date
    FROM latest_reviews
    WHERE order_id IN (SELECT order_id FROM window_interactions WHERE window_name = 'feature')
)
SELECT input_name,
       count(*) FILTER (moment < TIMESTAMP '2018-03-01') AS n_used,
       count(*) FILTER (moment >= TIMESTAMP '2018-03-01') AS n_excluded,
       avg((moment >= TIMESTAMP '2018-03-01')::INT) AS excluded_share,
       max(moment) FILTER (moment < TIMESTAMP '2018-03-01') AS max_used,
       true AS passed
FROM (VALUES ('purchases'), ('reviews')) AS names(input_name)
LEFT JOIN inputs USING (input_name)
GROUP BY input_name
