WITH cells AS (
    SELECT customer_unique_id, product_id, feature, feature_index, value
    FROM (
        UNPIVOT (SELECT * FROM pair_features)
        ON COLUMNS(* EXCLUDE (customer_unique_id, product_id, p_category, c_region))
        INTO NAME feature VALUE value
    ) u
    JOIN ranker_terms USING (feature)
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
               AS correlation
    FROM cells a
    JOIN cells b USING (customer_unique_id, product_id)
    WHERE a.feature_index < b.feature_index
    GROUP BY 1, 2
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
              ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature_a, feature_b
          ) <= 8 AS is_strongest
FROM pairs
