SELECT season, div_code, count(*) FILTER (layer = 'raw_after') = 0 AS purged,
    count(*) FILTER (layer = 'raw_before') AS raw_before, count(*) FILTER (layer = 'raw_after') AS raw_after,
    count(*) FILTER (layer = 'fact_before') AS fact_before, count(*) FILTER (layer = 'fact_after') AS fact_after
FROM (
    SELECT season, div_code, 'raw_before' AS layer FROM raw_matches
    UNION ALL SELECT season, div_code, 'raw_after' FROM ${valid_raw}
    UNION ALL SELECT season, div_code, 'fact_before' FROM ${fct_match}
    UNION ALL SELECT season, div_code, 'fact_after' FROM ${fct_match over valid_raw}
)
GROUP BY season, div_code
