SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, median(value) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM (
    SELECT feature, value::DOUBLE AS value
    FROM customer_features UNPIVOT INCLUDE NULLS (
        value FOR feature IN (frequency, monetary, recency_days, avg_order_value, median_item_price,
                              avg_installments, avg_review_given)
    )
    UNION ALL
    SELECT 'distance_km', distance_km FROM pair_features
)
GROUP BY 1
