SELECT season, div_code, match_date, home_team, away_team,
    CASE WHEN stored.cells IS NULL THEN 'added' WHEN landed.cells IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    if(change = 'changed', array_to_string([
        pair[1].key FOR pair IN list_zip(stored.cells, landed.cells) IF pair[1] IS DISTINCT FROM pair[2]
    ], ','), NULL) AS changed_columns
FROM ${slice_matches} AS stored
FULL JOIN ${slice_matches over slice_replace} AS landed USING (season, div_code, match_date, home_team, away_team)
WHERE stored.cells IS DISTINCT FROM landed.cells
