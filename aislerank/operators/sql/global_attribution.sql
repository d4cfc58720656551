SELECT feature, mean_points, avg(abs(contribution)) AS mean_abs_contribution,
       row_number() OVER (ORDER BY round(avg(abs(contribution)), 9) DESC, feature_index)::INT
           AS importance_rank
FROM contributions
GROUP BY feature, feature_index, mean_points
