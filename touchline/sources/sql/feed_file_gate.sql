WITH counted AS (
    SELECT file_id, files.season, files.div_code, first_day IS NOT NULL AS is_valid,
        http_status = 200 AND length(body) >= 100 AS is_available,
        count(line_no) AS row_count, count(match_date) AS dated_rows,
        count(*) FILTER (match_date < first_day OR match_date > last_day) AS outside
    FROM feed_files AS files
    LEFT JOIN ${valid_seasons} USING (season)
    LEFT JOIN (SELECT file_id, line_no, match_date FROM ${csv_feed_scan}) USING (file_id)
    GROUP BY ALL
)
SELECT file_id, season, div_code,
    CASE
        WHEN NOT is_valid THEN 'bad_season'
        WHEN is_available IS NOT TRUE THEN 'missing'
        WHEN file_id IN (SELECT file_id FROM ${split_lines} WHERE len(fields) > len(header)) THEN 'malformed'
        WHEN dated_rows = 0 THEN 'no_dates'
        WHEN outside > 0 THEN 'out_of_season'
        ELSE 'accepted'
    END AS verdict,
    row_count, dated_rows, if(is_valid, outside, NULL) AS outside_rows
FROM counted
