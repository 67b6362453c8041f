WITH new_raw AS ${slice_replace}, source AS ${merge_source}, stored AS ${fct_match}, unlike AS (
    SELECT * EXCLUDE (_loaded_at) FROM source EXCEPT SELECT * EXCLUDE (_loaded_at) FROM stored
)
SELECT season, div_code, count(*) AS source_rows, source_rows - count(is_stored) AS inserted,
    count(is_stored) AS updated, count(*) FILTER (is_stored AND is_unlike) AS changed
FROM source
LEFT JOIN (SELECT match_key, true AS is_stored FROM stored) USING (match_key)
LEFT JOIN (SELECT match_key, true AS is_unlike FROM unlike) USING (match_key)
GROUP BY season, div_code
