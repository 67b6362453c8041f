WITH held AS (SELECT season, div_code, file_id FROM ${slice_landing})
SELECT season, div_code, file_id, count(*) AS row_count, count(match_date) AS dated_rows,
    max(match_date) AS last_match_date, max(_loaded_at) AS last_loaded_at
FROM (
    FROM raw_matches ANTI JOIN held USING (season, div_code)
    UNION ALL BY NAME
    FROM ${csv_feed_scan} SEMI JOIN held USING (file_id)
)
GROUP BY ALL
