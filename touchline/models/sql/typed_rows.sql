-- Every dated raw row, typed and keyed.
SELECT
    md5(match_date || '-' || trim(home_team, ' ') || '-' || trim(away_team, ' ')) AS match_key,
    season, div_code, match_date,
    CASE WHEN time_raw <> '' THEN time_raw END AS kickoff_time,
    trim(home_team, ' ') AS home_team,
    trim(away_team, ' ') AS away_team,
    TRY_CAST(regexp_extract(COLUMNS('^ft_(.*_goals)$'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS '\1',
    ft_result AS full_time_result,
    TRY_CAST(regexp_extract(
        COLUMNS('^(ht_.*_goals|.*_(?:shots.*|corners|fouls|yellows|reds))$'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1
    ) AS INTEGER) AS '\1',
    list_filter([TRY_CAST(regexp_extract(
        COLUMNS('^(odds_.*)$'), '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
    ) AS DOUBLE)], lambda odds: isfinite(odds))[1] AS '\1',
    CASE WHEN trim(referee, ' ') <> '' THEN trim(referee, ' ') END AS referee,
    _loaded_at, _source_file
FROM raw_matches
WHERE match_date IS NOT NULL
