WITH replies AS (
    SELECT cue, [block FOR block IN blocks IF block.kind = 'text'][1].text AS text
    FROM writer_replies
    WHERE http_status = 200
), written AS (
    SELECT customer_unique_id, product_id,
           nullif(
               regexp_replace(
                   replace(text, '{category}', category), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
               ),
               ''
           ) AS sentence
    FROM prompt_texts
    JOIN clean_products USING (product_id)
    LEFT JOIN replies ON cue = array_to_string(string_split(signal_lines, chr(10))[1:2], chr(10))
)
SELECT customer_unique_id, product_id, if(cache_key IS NULL, sentence, c.explanation) AS explanation,
       CASE WHEN cache_key IS NOT NULL THEN 'cache'
            WHEN sentence IS NOT NULL THEN 'live' END AS explanation_source
FROM written
LEFT JOIN explanation_cache_merge c ON cache_key = customer_unique_id || ':' || product_id
