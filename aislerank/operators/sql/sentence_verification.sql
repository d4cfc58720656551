WITH entries AS (
    SELECT cache_key, explanation FROM explanation_cache_merge WHERE explanation IS NOT NULL
    UNION ALL
    SELECT customer_unique_id || ':' || product_id, explanation
    FROM explanation_sentences
    WHERE explanation_source = 'live'
), terms AS (
    SELECT 'jargon' AS kind, unnest(['algorithm', 'model', 'SHAP']) AS term
    UNION SELECT 'jargon', feature FROM ranker_terms
    UNION SELECT 'address', unnest(['you', 'your'])
    UNION SELECT 'region', region FROM state_regions
), found AS (
    SELECT cache_key, list(kind) AS kinds
    FROM entries
    JOIN terms ON regexp_matches(explanation, '(?i)(^|\W)' || regexp_escape(term) || '(\W|$)')
    LEFT JOIN customer_geo g
        ON contains(cache_key, ':') AND customer_unique_id = regexp_extract(cache_key, '(?s)^(.*):', 1)
    WHERE term IS DISTINCT FROM g.region
    GROUP BY 1
)
SELECT cache_key, len(words)::INT AS n_words, n_words >= 35 AS too_long,
       n_words = 0 OR len([w FOR w IN words[:-2] IF w[-1] IN ('.', '!', '?')]) > 0 AS not_one_sentence,
       list_contains(coalesce(kinds, []), 'jargon') AS has_jargon,
       NOT list_contains(coalesce(kinds, []), 'address') AS lacks_you,
       list_contains(coalesce(kinds, []), 'region') AS other_region,
       NOT (too_long OR not_one_sentence OR has_jargon OR lacks_you OR other_region) AS passed
FROM (SELECT cache_key, regexp_extract_all(explanation, '[^\pZ\t-\r\x85]+') AS words FROM entries)
LEFT JOIN found USING (cache_key)
