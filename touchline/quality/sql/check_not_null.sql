SELECT match_key, season, div_code, match_date, home_team, away_team, column_name
FROM (SELECT * REPLACE (home_goals::VARCHAR AS home_goals, away_goals::VARCHAR AS away_goals) FROM ${stg_matches})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (home_goals, away_goals, full_time_result))
WHERE value IS NULL
