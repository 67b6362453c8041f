WITH loaded AS (
    SELECT season, div_code, count(*) AS n, list_unique(list(home_team) || list(away_team))::BIGINT AS names
    FROM ${stg_matches}
    GROUP BY ALL
), calendar AS (
    SELECT season, div_code, count(DISTINCT (match_date, trim(home_team, ' '), trim(away_team, ' '))) FILTER (
        status IN ('played', 'awarded') AND (match_date || home_team || away_team) IS NOT NULL
    ) AS decided
    FROM fixtures
    GROUP BY ALL
)
SELECT season, div_code, coalesce(n, 0) AS matches, coalesce(names, 0) AS teams, coalesce(decided, 0) AS expected,
    CASE
        WHEN decided IS NULL THEN 'no_calendar'
        WHEN matches = expected THEN 'complete'
        WHEN matches = 0 THEN 'empty'
        WHEN matches < expected THEN 'short'
        ELSE 'over'
    END AS status
FROM loaded FULL JOIN calendar USING (season, div_code)
