SELECT *, count(*) AS row_count
FROM (
    SELECT 'match_key' AS column_name, match_key AS value FROM ${fct_match}
    UNION ALL
    SELECT 'team_match_key', team_match_key FROM ${fct_team_match}
)
GROUP BY ALL
HAVING count(*) > 1
