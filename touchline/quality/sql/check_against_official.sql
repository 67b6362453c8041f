WITH official AS ${official_standings}, computed AS (
    FROM ${league_table} JOIN ${dim_team} USING (team_key) SEMI JOIN official USING (season, div_code)
)
SELECT season, div_code, team_name,
    CASE
        WHEN official.position IS NULL THEN 'only_computed'
        WHEN computed.position IS NULL THEN 'only_official'
        ELSE 'differs'
    END AS issue,
    computed.position AS my_position, official.position AS official_position,
    computed.points AS my_points, official.points AS official_points,
    computed.goal_difference AS my_goal_difference, official.goal_difference AS official_goal_difference
FROM computed FULL JOIN official USING (season, div_code, team_name)
WHERE [my_position, my_points, my_goal_difference]
    IS DISTINCT FROM [official_position, official_points, official_goal_difference]
