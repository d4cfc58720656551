WITH curve AS (
    SELECT row_number() OVER rising AS n_products, count(*) OVER () AS n_catalog,
           sum(exposure) OVER rising / nullif(sum(exposure) OVER (), 0) AS share
    FROM (
        SELECT product_id, count(rank) FILTER (rank <= 10) AS exposure
        FROM products
        LEFT JOIN logged_candidates USING (product_id)
        GROUP BY 1
    )
    WINDOW rising AS (ORDER BY exposure, product_id)
)
SELECT point::INT AS point, n_products, n_products / n_catalog AS catalog_share,
       coalesce(share, 0) AS exposure_share
FROM range(100) AS points(point)
JOIN curve ON n_products = point * (n_catalog - 1) // 99 + 1
