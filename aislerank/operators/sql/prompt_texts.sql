-- The two parts of a prompt whose wording is fixed.
WITH lines AS (
    SELECT customer_unique_id, product_id, min(signal_rank) AS place,
           '- ' || gloss || if(
               arg_min(contribution, signal_rank) > 1e-9,
               ' (pushed the recommendation up)',
               ' (pulled it down)'
           ) AS line
    FROM top_attributions
    GROUP BY customer_unique_id, product_id, gloss
)
SELECT customer_unique_id, product_id,
       CASE route
           WHEN 'hybrid_only' THEN 'a repeat customer with ' || frequency || ' previous order(s)'
               || coalesce(', mostly in the ''' || nullif(preferred_category, '') || ''' category', '')
           WHEN 'regional_popularity' THEN 'a customer from the ' || s.region
               || ' region with no purchase history in the training window'
           ELSE 'a first-time visitor with no purchase history'
       END AS shopper,
       string_agg(line, chr(10) ORDER BY place) AS signal_lines
FROM lines
JOIN scored_candidates s USING (customer_unique_id, product_id)
LEFT JOIN customer_features USING (customer_unique_id)
GROUP BY 1, 2, 3
