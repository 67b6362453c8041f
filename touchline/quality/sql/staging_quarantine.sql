SELECT match_key, staged.season, staged.div_code, match_date, home_team, away_team,
    concat_ws(',',
        CASE WHEN home_goals IS NULL THEN 'null_home_goals' END,
        CASE WHEN away_goals IS NULL THEN 'null_away_goals' END,
        CASE WHEN full_time_result IS NULL THEN 'null_result' END,
        CASE WHEN full_time_result NOT IN ('H', 'D', 'A') THEN 'bad_result' END,
        CASE WHEN divisions.div_code IS NULL THEN 'unknown_division' END,
        CASE WHEN home_team = away_team THEN 'same_team' END,
        CASE WHEN stray.season IS NOT NULL THEN 'out_of_season' END
    ) AS reasons
FROM ${stg_matches} AS staged
LEFT JOIN ${check_date_in_season} AS stray USING (match_date, home_team, away_team)
LEFT JOIN divisions ON divisions.div_code = staged.div_code
WHERE reasons <> ''
