SELECT match_key, column_name, value, match_date, div_code
FROM (UNPIVOT ${fct_match_incremental} ON season, home_team_key, away_team_key INTO NAME column_name VALUE value)
WHERE CASE column_name
    WHEN 'season' THEN value NOT IN (SELECT season_key FROM ${dim_season over slice_replace})
    ELSE value NOT IN (SELECT team_key FROM ${dim_team over slice_replace})
END
