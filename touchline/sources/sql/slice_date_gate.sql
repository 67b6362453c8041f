SELECT season, div_code, _loaded_at, count(*) AS row_count, count(match_date) AS dated_rows,
    if(first_day IS NULL, NULL, count(*) FILTER (match_date < first_day OR match_date > last_day)) AS outside_rows,
    CASE
        WHEN first_day IS NULL THEN 'bad_season'
        WHEN dated_rows = 0 THEN 'no_dates'
        WHEN outside_rows > 0 THEN 'out_of_season'
        ELSE 'accepted'
    END AS verdict
FROM landed_matches LEFT JOIN ${valid_seasons} USING (season)
GROUP BY season, div_code, _loaded_at, first_day
