SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp
FROM order_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC, review_id DESC, review_creation_date DESC,
             review_score DESC
) = 1
