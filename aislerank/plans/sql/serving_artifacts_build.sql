SELECT artifact, n_rows, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'copurchase_similarity' AS artifact, count(*) AS n_rows, sum(similarity) AS total
    FROM copurchase_similarity
    UNION ALL SELECT 'content_vectors', count(*), sum(w_category) FROM content_vectors
    UNION ALL SELECT 'product_popularity', count(*), sum(n_buyers) FROM product_popularity
    UNION ALL SELECT 'popularity_lists', count(*), sum(n) FROM popularity_lists
    UNION ALL SELECT 'customer_geo', count(*), sum(n_uses) FROM customer_geo
    UNION ALL SELECT 'customer_features', count(*), sum(monetary) FROM customer_features
    UNION ALL SELECT 'product_features', count(*), sum(median_price_w) FROM product_features
    UNION ALL SELECT 'seller_features', count(*), sum(seller_order_count) FROM seller_features
    UNION ALL SELECT 'geo_centroids', count(*), sum(n_points) FROM geo_centroids
    UNION ALL SELECT 'cold_fill_stats', count(*), sum(distance_km) FROM cold_fill_stats
    UNION ALL SELECT 'history', count(*), count(*) FROM histories WHERE basis = 'feature'
)
