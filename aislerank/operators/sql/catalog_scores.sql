-- Every person with a history against every catalog product, by all three personal scores.
WITH content AS (
    SELECT basis, customer_unique_id, b.product_id,
           avg(if(a.category = b.category, a.w_category * b.w_category, 0)
               + a.w_name_lenght * b.w_name_lenght
               + a.w_description_lenght * b.w_description_lenght
               + a.w_photos_qty * b.w_photos_qty + a.w_weight_g * b.w_weight_g
               + a.w_length_cm * b.w_length_cm + a.w_height_cm * b.w_height_cm
               + a.w_width_cm * b.w_width_cm) AS content
    FROM histories
    JOIN content_vectors a USING (product_id)
    CROSS JOIN content_vectors b
    GROUP BY 1, 2, 3
), raw AS (
    SELECT basis, customer_unique_id, product_id, coalesce(cf, 0) AS cf, content.content
    FROM content
    LEFT JOIN copurchase_scores USING (basis, customer_unique_id, product_id)
), scales AS (
    SELECT basis, customer_unique_id, avg(cf) AS cf_mean, stddev_pop(cf) AS cf_sd,
           avg(raw.content) AS content_mean, stddev_pop(raw.content) AS content_sd
    FROM raw
    GROUP BY 1, 2
)
SELECT raw.*,
       0.25 * if(cf_sd > 1e-12, (cf - cf_mean) / cf_sd, cf)
       + 0.75 * if(content_sd > 1e-12, (raw.content - content_mean) / content_sd, raw.content) AS hybrid
FROM raw
JOIN scales USING (basis, customer_unique_id)
