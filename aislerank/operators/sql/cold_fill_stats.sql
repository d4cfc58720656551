SELECT 424::DOUBLE AS recency_days, avg(review_score) AS avg_review_given,
       avg(review_score) AS seller_review_mean,
       (
           SELECT median(2 * 6371 * asin(sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
           )))
           FROM feature_lines
           JOIN sellers USING (seller_id)
           JOIN geo_centroids a ON a.zip_code_prefix = customer_zip_code_prefix
           JOIN geo_centroids b ON b.zip_code_prefix = seller_zip_code_prefix
       ) AS distance_km
FROM (SELECT DISTINCT order_id, review_score FROM feature_lines)
