SELECT population, grouping_name, count(selection_rate)::INT AS n_selection_groups,
       count(tpr)::INT AS n_tpr_groups,
       if(n_selection_groups > 1, max(selection_rate) - min(selection_rate), NULL) AS dp_difference,
       if(n_selection_groups > 1, min(selection_rate) / nullif(max(selection_rate), 0), NULL) AS di_ratio,
       if(n_tpr_groups > 1, max(tpr) - min(tpr), NULL) AS tpr_gap
FROM group_rates
GROUP BY 1, 2
