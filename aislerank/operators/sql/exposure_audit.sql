SELECT n_persons, n_slots, hit_10, ndcg_10, gini, longtail_share, coverage, small_seller_share,
       catalog_small_share
FROM penalised_audits
WHERE population = 'logged' AND penalty = 0
