SELECT cache_key, written_at, explanation, model, route, signals, context.category,
       context.price_brl, context.popularity, context.review_mean,
       CASE WHEN written_at < TIMESTAMP '2018-08-01' THEN 'kept'
            WHEN min(written_at) OVER (PARTITION BY cache_key) < TIMESTAMP '2018-08-01' THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM explanation_cache
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY written_at DESC) = 1
