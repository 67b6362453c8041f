SELECT match_key, match_date, kickoff_time, season, div_code,
    md5(home_team) AS home_team_key, md5(away_team) AS away_team_key,
    staged.* EXCLUDE (
        match_key, match_date, kickoff_time, season, div_code, home_team, away_team, _loaded_at, _source_file
    ),
    coalesce(award.home, 0) AS home_points, coalesce(award.away, 0) AS away_points, _loaded_at
FROM ${stg_matches} AS staged
LEFT JOIN (VALUES ('H', 3, 0), ('D', 1, 1), ('A', 0, 3)) AS award (code, home, away) ON code = full_time_result
