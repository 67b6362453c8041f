WITH staged AS ${stg_matches}, unexpected AS ${check_accepted_values},
counts (model, column_name, rule, failures) AS (
    SELECT 'raw_matches', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('^(.*_team)$')) AS '\1' FROM raw_matches) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_matches', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(match_.*|season|.*_team|(?:home|away)_goals|.*_result)$')) AS '\1'
        FROM staged
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_matches', 'match_key', 'unique', count(*)
    FROM (SELECT 1 FROM staged GROUP BY match_key HAVING count(match_key) > 1)
    UNION ALL
    SELECT 'stg_matches', name, 'accepted_values', (SELECT count(*) FROM unexpected WHERE column_name = name)
    FROM unnest(['div_code', 'full_time_result']) AS checked (name)
    UNION ALL
    SELECT 'stg_matches', 'home_team', 'not_same_team', count(*) FROM staged WHERE home_team = away_team
    UNION ALL
    SELECT 'stg_matches', 'match_date', 'in_season', count(*) FROM ${check_date_in_season}
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status FROM counts
