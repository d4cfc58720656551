WITH sales AS (
    SELECT product_id, count(DISTINCT order_id) AS n_orders, median(unit_price) AS own_price,
           avg(freight_value) AS own_freight
    FROM feature_lines
    GROUP BY 1
), reviewed AS (
    SELECT DISTINCT order_id, product_id, review_score FROM feature_lines
), mains AS (
    SELECT product_id, seller_id FROM feature_lines
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, seller_id) = 1
), priced AS (
    SELECT *, coalesce(own_price, median(own_price) OVER (PARTITION BY category)) AS known_price
    FROM clean_products
    LEFT JOIN sales USING (product_id)
)
SELECT product_id, coalesce(n_orders, 0) AS popularity, (n_orders IS NOT NULL)::INT AS has_sales,
       coalesce(known_price, median(known_price) OVER ()) AS median_price,
       coalesce(own_freight, median(own_freight) OVER ()) AS mean_freight,
       coalesce(own_review, (SELECT avg(review_score) FROM reviewed)) AS review_mean,
       seller_id AS main_seller_id
FROM priced
LEFT JOIN (SELECT product_id, avg(review_score) AS own_review FROM reviewed GROUP BY 1) r
    USING (product_id)
LEFT JOIN mains USING (product_id)
