WITH spans AS (
    SELECT measure, if(measure = 'delivery_days', 60, 100) AS n_bins,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           if(min(value) = max(value), 1, max(value) - min(value)) AS span
    FROM order_measures
    GROUP BY 1
), counts AS (
    SELECT measure, least(floor(round(n_bins * (value - low) / span, 9)), n_bins - 1) AS bin, count(*) AS n
    FROM order_measures
    JOIN spans USING (measure)
    GROUP BY 1, 2
)
SELECT measure, bins.bin::INT AS bin, low + bins.bin * span / n_bins AS lower_edge,
       low + (bins.bin + 1) * span / n_bins AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM spans) bins
LEFT JOIN counts USING (measure, bin)
