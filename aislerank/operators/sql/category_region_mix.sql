WITH largest AS (
    SELECT category, count(*) AS n_lines,
           nullif(count(*) FILTER (l.region = 'Center-West'), 0) AS in_center_west,
           nullif(count(*) FILTER (l.region = 'North'), 0) AS in_north,
           nullif(count(*) FILTER (l.region = 'Northeast'), 0) AS in_northeast,
           nullif(count(*) FILTER (l.region = 'South'), 0) AS in_south,
           nullif(count(*) FILTER (l.region = 'Southeast'), 0) AS in_southeast
    FROM feature_lines l
    WHERE category IS NOT NULL
    GROUP BY 1
    ORDER BY n_lines DESC, category
    LIMIT 10
)
SELECT *, greatest(center_west, north, northeast, south, southeast)
          - least(center_west, north, northeast, south, southeast) AS spread
FROM (
    SELECT category, n_lines, COLUMNS('^in_(.*)') / sum(COLUMNS('^in_(.*)')) OVER () AS "\1" FROM largest
)
