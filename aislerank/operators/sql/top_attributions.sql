SELECT customer_unique_id, product_id,
       row_number() OVER (
           PARTITION BY customer_unique_id, product_id
           ORDER BY round(abs(contribution), 9) DESC, c.feature_index
       )::INT AS signal_rank,
       feature, feature_value, contribution,
       CASE WHEN starts_with(feature, 'region_') AND c.region = 'unknown'
                THEN 'the shopper''s region is unknown to the marketplace'
            WHEN feature_value <= 0 AND absent_gloss IS NOT NULL THEN absent_gloss
            ELSE t.gloss END AS gloss,
       -- The factor sends halfway cases away from zero.
       printf('%s=%.4g (%s%.2f)', feature, round(feature_value, 12) * (1 + 1e-14),
              if(contribution > 0, '+', ''), contribution) AS note
FROM contributions c
JOIN ranker_terms t USING (feature)
WHERE rank <= 3
QUALIFY signal_rank <= 5
