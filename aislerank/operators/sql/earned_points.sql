-- What each feature of each routed candidate earns under the saved ranker.
WITH encoded AS (
    SELECT * EXCLUDE (p_category, c_region)
    FROM described_pairs
    SEMI JOIN routed_candidates USING (customer_unique_id, product_id)
)
SELECT customer_unique_id, product_id, feature, feature_index, feature_value,
       points[1 + len([cut FOR cut IN cuts IF cut <= feature_value])] AS earned
FROM (
    UNPIVOT encoded ON COLUMNS(* EXCLUDE (customer_unique_id, product_id))
    INTO NAME feature VALUE feature_value
) cells
JOIN ranker_terms USING (feature)
