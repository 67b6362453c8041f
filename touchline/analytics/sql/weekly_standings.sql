WITH sides AS ${fct_team_match}, totals AS (
    SELECT season, div_code, week_end, team_key, count(*) AS played, sum(points)::BIGINT AS points,
        sum(goals_for)::BIGINT AS goals_for, (sum(goals_for) - sum(goals_against))::BIGINT AS goal_difference
    FROM (SELECT DISTINCT season, div_code, date_trunc('week', match_date)::DATE + 6 AS week_end FROM sides)
    JOIN sides USING (season, div_code)
    WHERE match_date <= week_end
    GROUP BY ALL
)
SELECT *, rank() OVER (
    PARTITION BY season, div_code, week_end
    ORDER BY points DESC, goal_difference DESC NULLS LAST, goals_for DESC NULLS LAST
)::INTEGER AS position
FROM totals
