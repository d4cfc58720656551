SELECT category, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS line_share
FROM feature_lines
WHERE category IS NOT NULL
GROUP BY category
