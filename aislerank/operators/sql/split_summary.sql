SELECT *, n_similar_pairs / nullif((SELECT count(*) FROM products) ** 2, 0) AS density
FROM (
    SELECT count(*) FILTER (side = 'train') AS n_train_pairs,
           count(*) FILTER (side = 'held') AS n_held_pairs,
           count(DISTINCT customer_unique_id) FILTER (side = 'held') AS n_eval_persons,
           n_held_pairs / nullif(n_eval_persons, 0) AS held_per_person,
           avg(is_reachable::INT) FILTER (side = 'held') AS reachability,
           (SELECT count(*) FROM similarities WHERE basis = 'split') AS n_similar_pairs
    FROM (
        SELECT *, bool_or(side = 'train') OVER (PARTITION BY product_id) AS is_reachable
        FROM leave_last_order_split
    )
)
