WITH known AS (
    FROM (SELECT div_code FROM raw_matches UNION SELECT div_code FROM fixtures)
    LEFT JOIN (SELECT div_code, max(match_date) AS latest_match_date FROM ${stg_matches} GROUP BY ALL)
        USING (div_code)
    LEFT JOIN ${load_freshness} USING (div_code)
)
SELECT div_code, latest_match_date, (DATE '2026-12-15' - latest_match_date)::INTEGER AS age_days,
    count(*) FILTER (
        match_date > coalesce(latest_match_date, DATE '-infinity')
        AND match_date < coalesce(make_timestamp(epoch_us(last_loaded_at))::DATE, DATE '2026-12-15')
        AND coalesce(fixtures.status, '') NOT IN ('postponed', 'void')
    ) AS overdue_fixtures,
    coalesce(known.status, 'error') AS load_status,
    if(load_status = 'pass', if(overdue_fixtures > 0, 'source_silent', 'ok'), 'not_loading') AS diagnosis
FROM known LEFT JOIN fixtures USING (div_code)
GROUP BY div_code, latest_match_date, known.status
