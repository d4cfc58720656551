UNPIVOT (
    SELECT (SELECT count(*) FROM market_orders) AS orders_raw,
           (SELECT count(*) FROM market_orders WHERE order_status <> 'delivered') AS dropped_not_delivered,
           (SELECT count(*) FROM order_items) AS item_rows_raw,
           (SELECT count(*) FROM order_lines) AS item_lines_after_unit_dedupe,
           (SELECT count(*) FROM order_reviews) AS reviews_raw,
           (SELECT count(*) - count(DISTINCT order_id) FROM order_reviews) AS dropped_duplicate_reviews,
           (SELECT count(*) - count(product_category_name) FROM products) AS missing_category,
           (
               SELECT 7 * count(*) - count(product_name_lenght) - count(product_description_lenght)
                      - count(product_photos_qty) - count(product_weight_g) - count(product_length_cm)
                      - count(product_height_cm) - count(product_width_cm)
               FROM products
           ) AS imputed_attribute_values,
           (SELECT n_excluded FROM leakage_audit WHERE input_name = 'reviews') AS late_reviews_excluded,
           (SELECT count(*) FROM customer_features) AS customer_features,
           (SELECT count(*) FROM product_features) AS product_features,
           (SELECT count(*) FROM seller_features) AS seller_features
) ON COLUMNS(*) INTO NAME measure VALUE n
