WITH totals AS (
    SELECT season, div_code, team_key, count(*) AS played,
        count(*) FILTER (points = 3) AS won,
        count(*) FILTER (points = 1) AS drawn,
        count(*) FILTER (points = 0) AS lost,
        sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
    FROM ${fct_team_match}
    GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
    rank() OVER (
        PARTITION BY season, div_code
        ORDER BY points DESC, goal_difference DESC NULLS LAST, goals_for DESC NULLS LAST
    )::INTEGER AS position
FROM totals
