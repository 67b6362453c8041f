WITH backfills AS (
    FROM load_requests WHERE season NOT IN ('', '2627')
), new_raw AS (
    WITH load_requests AS (FROM backfills) FROM ${loaded_raw}
), stored AS ${fct_match}, source AS ${merge_source}, counted AS (
    SELECT season, if(match_key IN (SELECT match_key FROM source), 'replaced', 'kept') AS fate FROM stored
    UNION ALL
    SELECT season, if(match_key IN (SELECT match_key FROM stored), 'updated', 'inserted') FROM source
)
SELECT season,
    count(*) FILTER (fate IN ('kept', 'replaced')) AS matches_before,
    count(*) FILTER (fate <> 'replaced') AS matches_after,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'updated') AS updated
FROM counted
GROUP BY season
