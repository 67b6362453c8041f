SELECT ['slice', 'season', 'division', 'total'][grouping(season, div_code) + 1] AS level, season, div_code,
    count(*) AS matches,
    coalesce(list_unique(list(home_team_key) || list(away_team_key)), 0)::BIGINT AS teams,
    count(*) FILTER (full_time_result = 'H') AS home_wins,
    count(*) FILTER (full_time_result = 'D') AS draws,
    count(*) FILTER (full_time_result = 'A') AS away_wins,
    avg(home_goals::BIGINT + away_goals) AS goals_per_match, avg(home_points - away_points) AS home_advantage
FROM ${fct_match}
GROUP BY CUBE (season, div_code)
