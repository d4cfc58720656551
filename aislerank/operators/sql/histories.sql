-- What the generators are fitted on: the feature window, or the training side of the split.
SELECT 'feature' AS basis, customer_unique_id, product_id
FROM purchase_pairs
WHERE window_name = 'feature' AND in_catalog
UNION ALL
SELECT 'split', customer_unique_id, product_id
FROM leave_last_order_split
WHERE side = 'train' AND product_id IN (SELECT product_id FROM products)
