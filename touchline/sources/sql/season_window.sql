SELECT season, first_day IS NOT NULL AS is_valid, first_day, last_day,
    (SELECT count(*) FROM raw_matches WHERE season = codes.season) AS stored_rows
FROM (
    SELECT season FROM load_requests UNION SELECT season FROM feed_files UNION SELECT season FROM raw_matches
) AS codes
LEFT JOIN ${valid_seasons} USING (season)
WHERE season IS NOT NULL
