WITH loads AS (
    SELECT DISTINCT div_code, _loaded_at, TIMESTAMPTZ '2026-12-15 06:00:00+00' AS as_of
    FROM raw_matches
    WHERE _loaded_at <= as_of
), gaps AS (
    SELECT div_code, _loaded_at AS gap_start, lead(_loaded_at, 1, as_of) OVER later AS gap_end,
        lead(_loaded_at) OVER later IS NULL AS is_open
    FROM loads
    WINDOW later AS (PARTITION BY div_code ORDER BY _loaded_at)
)
SELECT *, if(gap_end > gap_start + INTERVAL 360 HOURS, 'error', 'warn') AS status
FROM gaps
WHERE gap_end > gap_start + INTERVAL 192 HOURS
