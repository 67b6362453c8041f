SELECT season, div_code, team_key, team_name,
    original.points AS points_before, corrected.points AS points_after,
    original.goal_difference AS goal_difference_before, corrected.goal_difference AS goal_difference_after,
    original.position AS position_before, corrected.position AS position_after
FROM ${league_table over first_loads} AS original
FULL JOIN ${league_table} AS corrected USING (season, div_code, team_key)
JOIN ${dim_team} USING (team_key)
WHERE [points_before, goal_difference_before, position_before]
    IS DISTINCT FROM [points_after, goal_difference_after, position_after]
