-- The ranker's features of every pair that was logged or is a candidate.
WITH pairs AS (
    SELECT * FROM logged_pairs
    UNION
    SELECT customer_unique_id, product_id FROM routed_candidates
)
SELECT pairs.customer_unique_id, pairs.product_id,
       coalesce(c.frequency, 0)::DOUBLE AS c_frequency,
       coalesce(c.monetary, 0) AS c_monetary,
       coalesce(c.recency_days, f.recency_days) AS c_recency_days,
       coalesce(c.avg_order_value, 0) AS c_avg_order_value,
       coalesce(c.median_item_price, 0) AS c_median_item_price,
       coalesce(c.avg_installments, 0) AS c_avg_installments,
       coalesce(c.avg_review_given, f.avg_review_given, 0) AS c_avg_review_given,
       coalesce(p.popularity, 0)::DOUBLE AS p_popularity,
       coalesce(p.median_price_w, 0) AS p_median_price_w,
       coalesce(p.freight_ratio, 0) AS p_freight_ratio,
       coalesce(p.review_mean, 0) AS p_review_mean,
       coalesce(p.price_band, 0)::DOUBLE AS p_price_band,
       coalesce(p.has_sales, 0)::DOUBLE AS p_has_sales,
       coalesce(p.category_satisfaction_rate, 0) AS p_category_satisfaction_rate,
       coalesce(p.product_photos_qty, 0) AS p_product_photos_qty,
       coalesce(p.product_description_lenght, 0) AS p_product_description_lenght,
       coalesce(p.product_weight_g, 0) AS p_product_weight_g,
       coalesce(s.seller_order_count, 0)::DOUBLE AS s_seller_order_count,
       coalesce(s.seller_review_mean, f.seller_review_mean, 0) AS s_seller_review_mean,
       if(c.preferred_category = p.category, 1, 0)::DOUBLE AS category_match,
       coalesce(p.median_price_w - c.median_item_price, 0) AS price_delta,
       if(g.state = s.seller_state, 1, 0)::DOUBLE AS same_state,
       coalesce(2 * 6371 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
       )), f.distance_km, 0) AS distance_km,
       (c.frequency IS NOT NULL)::DOUBLE AS has_history,
       coalesce(x.cf, 0) AS cf_signal,
       if(x.cf > 0, 1, 0)::DOUBLE AS has_cf_signal,
       coalesce(shares.line_share, 0) AS p_category_freq,
       if(g.region = 'Center-West', 1, 0)::DOUBLE AS region_center_west,
       if(g.region = 'North', 1, 0)::DOUBLE AS region_north,
       if(g.region = 'Northeast', 1, 0)::DOUBLE AS region_northeast,
       if(g.region = 'South', 1, 0)::DOUBLE AS region_south,
       if(g.region = 'Southeast', 1, 0)::DOUBLE AS region_southeast,
       coalesce(p.category, 'unknown') AS p_category,
       coalesce(g.region, 'unknown') AS c_region
FROM pairs
CROSS JOIN cold_fill_stats f
LEFT JOIN customer_features c ON c.customer_unique_id = pairs.customer_unique_id
LEFT JOIN customer_geo g ON g.customer_unique_id = pairs.customer_unique_id
LEFT JOIN product_features p ON p.product_id = pairs.product_id
LEFT JOIN seller_features s ON s.seller_id = p.main_seller_id
LEFT JOIN geo_centroids a ON a.zip_code_prefix = g.zip_code_prefix
LEFT JOIN geo_centroids b ON b.zip_code_prefix = s.seller_zip_code_prefix
LEFT JOIN category_shares shares ON shares.category = coalesce(p.category, 'unknown')
LEFT JOIN (SELECT * FROM copurchase_scores WHERE basis = 'feature') x
    ON x.customer_unique_id = pairs.customer_unique_id AND x.product_id = pairs.product_id
