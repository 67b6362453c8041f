WITH sides AS (
    SELECT match_key, match_date, season, div_code,
        if(is_home, home_team_key, away_team_key) AS team_key,
        if(is_home, away_team_key, home_team_key) AS opponent_key,
        is_home,
        if(is_home, home_goals, away_goals) AS goals_for,
        if(is_home, away_goals, home_goals) AS goals_against,
        if(is_home, home_points, away_points) AS points,
        if(is_home, home_shots, away_shots) AS shots,
        if(is_home, home_shots_on_target, away_shots_on_target) AS shots_on_target,
        if(is_home, home_corners, away_corners) AS corners,
        if(is_home, home_yellows, away_yellows) AS yellows,
        if(is_home, home_reds, away_reds) AS reds
    FROM (SELECT *, unnest([true, false]) AS is_home FROM ${fct_match})
)
SELECT md5(match_key || '-' || team_key) AS team_match_key, *, MAP {3: 'W', 1: 'D', 0: 'L'}[points] AS result
FROM sides
