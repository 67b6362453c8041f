SELECT * FROM build_log
UNION ALL
SELECT TIMESTAMPTZ '2026-12-15 06:00:00+00', 'prod', 'fct_match', count(*), 'full-1' FROM ${fct_match}
UNION ALL
SELECT TIMESTAMPTZ '2026-12-29 06:00:00+00', 'prod', 'fct_match', count(*), 'incremental-1'
FROM ${fct_match_incremental}
