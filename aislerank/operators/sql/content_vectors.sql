WITH standardised AS (
    SELECT product_id, category,
           CASE WHEN min(COLUMNS('product_(.*_.*)')) OVER () < max(COLUMNS('product_(.*_.*)')) OVER ()
                THEN (COLUMNS('product_(.*_.*)') - avg(COLUMNS('product_(.*_.*)')) OVER ())
                     / stddev_pop(COLUMNS('product_(.*_.*)')) OVER ()
                ELSE 0 END AS "w_\1"
    FROM clean_products
), measured AS (
    SELECT *, sqrt(1 + w_name_lenght ** 2 + w_description_lenght ** 2 + w_photos_qty ** 2
                   + w_weight_g ** 2 + w_length_cm ** 2 + w_height_cm ** 2 + w_width_cm ** 2) AS norm
    FROM standardised
)
SELECT product_id, category, 1 / norm AS w_category, COLUMNS('^w_.*') / norm AS "\0"
FROM measured
