WITH shipped AS (
    SELECT DISTINCT order_id, seller_id, review_score FROM feature_lines
)
SELECT seller_id, seller_order_count,
       coalesce(own_review, (SELECT avg(review_score) FROM shipped)) AS seller_review_mean,
       seller_state, seller_zip_code_prefix,
       seller_order_count < median(seller_order_count) OVER () AS is_small
FROM (
    SELECT seller_id, count(*) AS seller_order_count, avg(review_score) AS own_review
    FROM shipped
    GROUP BY 1
) s
LEFT JOIN sellers USING (seller_id)
