SELECT * EXCLUDE (p_category, c_region)
FROM described_pairs
SEMI JOIN candidate_lists USING (customer_unique_id, product_id)
