SELECT *
FROM (
    SELECT season, div_code, sum(COLUMNS('^(won|lost|goals_for|goals_against)$'))::BIGINT AS '\1'
    FROM ${league_table}
    GROUP BY season, div_code
)
WHERE won <> lost OR goals_for <> goals_against
