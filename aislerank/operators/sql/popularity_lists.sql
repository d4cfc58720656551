SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY n DESC, product_id)::INT AS rank,
       product_id, n
FROM (
    SELECT l.region AS list_name, product_id, count(*) AS n
    FROM feature_lines l
    WHERE l.region IS NOT NULL AND category IS NOT NULL
    GROUP BY 1, 2
    UNION ALL
    SELECT 'global', product_id, n_buyers FROM product_popularity
)
QUALIFY rank <= if(list_name = 'global', 50, 500)
