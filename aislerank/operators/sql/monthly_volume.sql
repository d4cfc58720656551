SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS n_orders,
       count(*) FILTER (order_status = 'delivered') AS n_delivered,
       CASE WHEN order_month BETWEEN '2017-01' AND '2018-02' THEN 'feature'
            WHEN order_month BETWEEN '2018-03' AND '2018-05' THEN 'label'
            WHEN order_month BETWEEN '2018-06' AND '2018-08' THEN 'holdout' END AS window_name
FROM market_orders
GROUP BY 1
