WITH placed AS (
    SELECT order_id, customer_unique_id FROM market_orders JOIN order_customers USING (customer_id)
)
SELECT *
FROM (
    SELECT min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order,
           count(*) AS n_orders, avg((order_status = 'delivered')::INT) AS delivered_share
    FROM market_orders
), (
    SELECT count(*) AS n_unique_customers, avg((n = 1)::INT) AS single_order_share,
           count(*) FILTER (n > 1) AS repeat_buyers, max(n) AS max_orders
    FROM (SELECT count(*) AS n FROM placed GROUP BY customer_unique_id)
), (
    SELECT count(*) AS n_products FROM products
), (
    SELECT count(*) AS n_sellers FROM sellers
), (
    SELECT count(DISTINCT product_category_name_english) AS n_categories,
           count(DISTINCT product_category_name) FILTER (product_category_name_english IS NULL)
               AS n_untranslated
    FROM products
    JOIN order_items USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
), (
    SELECT avg((review_score >= 4)::INT) AS review_share_ge4 FROM order_reviews
), (
    SELECT count(*) AS order_item_rows FROM order_items
), (
    SELECT count(DISTINCT (customer_unique_id, product_id)) AS unique_pairs
    FROM placed
    JOIN order_items USING (order_id)
)
