WITH teams AS ${dim_team}
SELECT opponent_key, sides.team_key, count(*) AS matches,
    count(*) FILTER (points = 3) AS wins,
    count(*) FILTER (points = 1) AS draws,
    count(*) FILTER (points = 0) AS losses,
    sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
    sum(points) / count(*) AS points_per_game, own.team_name, other.team_name AS opponent_name
FROM ${fct_team_match} AS sides
JOIN teams AS own ON own.team_key = sides.team_key
JOIN teams AS other ON other.team_key = opponent_key
GROUP BY ALL
