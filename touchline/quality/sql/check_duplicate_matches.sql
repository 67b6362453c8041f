WITH copies AS (
    SELECT * REPLACE (trim(home_team, ' ') AS home_team, trim(away_team, ' ') AS away_team),
        [ft_home_goals, ft_away_goals, ft_result] AS score
    FROM raw_matches
    WHERE match_date IS NOT NULL
)
SELECT match_date, home_team, away_team, count(*) AS row_count, count(DISTINCT _loaded_at) AS loads,
    count(DISTINCT [season, div_code]) AS slices, count(DISTINCT score) AS scores,
    count(DISTINCT score) FILTER (_loaded_at = newest) AS newest_scores
FROM (SELECT *, max(_loaded_at) OVER (PARTITION BY match_date, home_team, away_team) AS newest FROM copies)
GROUP BY ALL
HAVING count(*) > 1
