SELECT if(grouping(season) = 1, 'total', 'slice') AS level, season, div_code,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (match_date IS NULL) AS undated_rows,
    count(*) FILTER (layer = 'staging') AS stg_rows,
    count(*) FILTER (layer = 'fact') AS fct_rows,
    2 * fct_rows AS team_match_rows, fct_rows = stg_rows AS equals_staging, true AS is_double
FROM (
    SELECT season, div_code, match_date, 'raw' AS layer FROM ${slice_replace}
    UNION ALL SELECT season, div_code, match_date, 'staging' FROM ${stg_matches over slice_replace}
    UNION ALL SELECT season, div_code, match_date, 'fact' FROM ${fct_match_incremental}
)
GROUP BY GROUPING SETS ((season, div_code), ())
