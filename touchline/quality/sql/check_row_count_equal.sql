SELECT (SELECT count(*) FROM ${fct_match_incremental}) AS fct_rows, count(*) AS stg_rows
FROM ${stg_matches over slice_replace}
HAVING count(*) <> (SELECT count(*) FROM ${fct_match_incremental})
