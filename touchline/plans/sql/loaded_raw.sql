-- The raw table after the requests are loaded.
WITH loaded AS (FROM ${season_load} WHERE is_current)
SELECT * FROM raw_matches ANTI JOIN loaded USING (season, div_code)
UNION ALL
SELECT * EXCLUDE (file_id, line_no) FROM ${csv_feed_scan} SEMI JOIN loaded USING (file_id)
