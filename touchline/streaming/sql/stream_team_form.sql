SELECT team_key, team_name, max(match_date) AS last_match_date, count(*) AS matches_in_window,
    sum(points)::BIGINT AS points_last_5, sum(goals_for)::BIGINT AS goals_for_last_5,
    sum(goals_against)::BIGINT AS goals_against_last_5, string_agg(result, '' ORDER BY n) AS form
FROM (FROM ${numbered_team_matches} QUALIFY n > max(n) OVER (PARTITION BY team_key) - 5)
JOIN ${dim_team} USING (team_key)
GROUP BY team_key, team_name
