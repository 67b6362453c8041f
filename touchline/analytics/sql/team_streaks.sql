WITH histories AS (
    SELECT team_key, string_agg(result, '' ORDER BY n) AS results, list(match_date ORDER BY n) AS dates
    FROM ${numbered_team_matches}
    GROUP BY team_key
), runs AS (
    SELECT *, translate(results, 'WD', 'UU') AS unbeaten,
        list_max(regexp_extract_all(unbeaten, 'U+')) AS best, strpos(unbeaten, best) AS start
    FROM histories
)
SELECT team_key, team_name,
    coalesce(length(list_max(regexp_extract_all(results, 'W+'))), 0) AS longest_win_run,
    coalesce(length(best), 0) AS longest_unbeaten_run,
    coalesce(length(list_max(regexp_extract_all(results, 'L+'))), 0) AS longest_losing_run,
    dates[start] AS unbeaten_from, dates[start + length(best) - 1] AS unbeaten_to,
    results[-1] AS current_result, length(results) - length(rtrim(results, results[-1])) AS current_run
FROM runs JOIN ${dim_team} USING (team_key)
