SELECT customer_unique_id, product_id FROM purchase_pairs WHERE window_name = 'holdout'
