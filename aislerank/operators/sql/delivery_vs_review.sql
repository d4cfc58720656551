WITH reviewed AS (
    SELECT * FROM deliveries JOIN latest_reviews USING (order_id)
)
SELECT segment, count(*) AS n_orders, count(*) / (SELECT count(*) FROM reviewed) AS share,
       median(days) AS median_delivery_days, avg(review_score) AS mean_score
FROM (
    SELECT *, unnest(['score_' || review_score, if(is_late, 'late', 'on_time')]) AS segment FROM reviewed
)
GROUP BY 1
