WITH stored AS (FROM raw_matches)
SELECT *
FROM unnest(['2024-01-01 00:00:00+00', '2025-01-01 00:00:00+00', '2026-01-01 00:00:00+00']::TIMESTAMPTZ[])
    AS moments (known_at),
LATERAL (WITH raw_matches AS (FROM stored WHERE _loaded_at <= known_at) FROM ${league_table})
