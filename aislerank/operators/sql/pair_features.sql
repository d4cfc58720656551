SELECT * EXCLUDE (cf_signal, has_cf_signal, p_category_freq, region_center_west, region_north,
                  region_northeast, region_south, region_southeast)
FROM described_pairs
SEMI JOIN logged_pairs USING (customer_unique_id, product_id)
