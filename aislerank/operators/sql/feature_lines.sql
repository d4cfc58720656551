-- The feature window's lines, with their category and the review that existed at the cutoff.
SELECT w.*, category, review_score
FROM window_interactions w
LEFT JOIN clean_products USING (product_id)
LEFT JOIN (
    SELECT * FROM latest_reviews WHERE review_creation_date < TIMESTAMP '2018-03-01'
) r USING (order_id)
WHERE window_name = 'feature'
