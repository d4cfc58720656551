SELECT if(frequency >= 2, 'repeat', 'one-shot') AS cohort, count(*) AS n_persons,
       count(*) / sum(count(*)) OVER () AS share, avg(monetary) AS monetary,
       avg(avg_order_value) AS avg_order_value, avg(median_item_price) AS median_item_price,
       avg(avg_review_given) AS avg_review_given, avg(avg_installments) AS avg_installments
FROM customer_features
GROUP BY 1
