SELECT route, count(*) AS n_persons, count(*) / sum(count(*)) OVER () AS share
FROM candidate_lists
WHERE stage1_rank = 0
GROUP BY route
