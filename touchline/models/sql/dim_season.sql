SELECT DISTINCT season AS season_key,
    2000 + TRY_CAST(regexp_extract(season, '^\d\d') AS INTEGER) AS season_start_year,
    '20' || season[1:2] || '/' || season[3:4] AS season_label
FROM ${stg_matches}
