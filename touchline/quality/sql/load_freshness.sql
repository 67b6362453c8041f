SELECT if(grouping(div_code) = 1, 'table', 'division') AS level, div_code, max(_loaded_at) AS last_loaded_at,
    floor((epoch_us(TIMESTAMPTZ '2026-12-15 06:00:00+00') - epoch_us(last_loaded_at)) / 1e6)::BIGINT AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 15 * 86400 THEN 'error'
        WHEN age_seconds > 8 * 86400 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM raw_matches
GROUP BY ROLLUP (div_code)
