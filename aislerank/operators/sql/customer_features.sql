WITH per_order AS (
    SELECT order_id, customer_unique_id, order_purchase_timestamp AS purchased, customer_state,
           customer_zip_code_prefix, l.region, review_score, sum(price) AS order_value
    FROM feature_lines l
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
), habits AS (
    SELECT customer_unique_id, count(*) AS frequency, sum(order_value) AS monetary,
           avg(installments) AS avg_installments, avg(review_score) AS avg_review_given
    FROM per_order
    LEFT JOIN (
        SELECT order_id, max(payment_installments) AS installments FROM order_payments GROUP BY 1
    ) p USING (order_id)
    GROUP BY 1
), latest AS (
    SELECT * FROM per_order
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY purchased DESC, order_id DESC
    ) = 1
), tastes AS (
    SELECT customer_unique_id, category FROM feature_lines
    WHERE category IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, category) = 1
), prices AS (
    SELECT customer_unique_id, median(unit_price) AS median_item_price FROM feature_lines GROUP BY 1
)
SELECT customer_unique_id, frequency, monetary,
       floor((epoch_us(TIMESTAMP '2018-03-01') - epoch_us(purchased)) / 86400e6)::INT AS recency_days,
       monetary / frequency AS avg_order_value, median_item_price, avg_installments,
       avg_review_given, category AS preferred_category, customer_state AS state,
       customer_zip_code_prefix AS zip_code_prefix, latest.region
FROM habits
JOIN latest USING (customer_unique_id)
JOIN prices USING (customer_unique_id)
LEFT JOIN tastes USING (customer_unique_id)
