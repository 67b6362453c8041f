SELECT file_id,
    count(match_date) FILTER (regexp_matches(date_raw, '/\d{4}')) AS long_year_rows,
    count(match_date) - long_year_rows AS short_year_rows,
    count(*) - count(match_date) AS unparsed_rows,
    min(match_date) AS first_date, max(match_date) AS last_date, count(DISTINCT match_date) AS match_days
FROM ${csv_feed_scan}
GROUP BY file_id
