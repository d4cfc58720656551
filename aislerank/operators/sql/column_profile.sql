WITH typed AS (
    SELECT *, if(data_type IN ('BIGINT', 'DOUBLE'), TRY_CAST(cell AS DOUBLE), NULL) AS number
    FROM raw_cells
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
       100 * n_missing / n_rows AS missing_pct, count(DISTINCT cell) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value, median(number) AS median_value,
       CASE WHEN data_type NOT IN ('BIGINT', 'DOUBLE') AND column_name NOT LIKE 'review_comment%' THEN
           [left(example, 40) FOR example IN list_sort(list_distinct(list(cell)))[:4]]
       END AS examples
FROM typed
GROUP BY table_name, column_name, data_type
