WITH wanted AS (
    SELECT DISTINCT request_id, coalesce(nullif(season, ''), '2627') AS season, unnest(div_codes) AS div_code
    FROM load_requests
), newest AS (
    SELECT DISTINCT ON (request_id, season, div_code) * EXCLUDE (body)
    FROM feed_files JOIN ${feed_file_gate} USING (file_id, season, div_code)
    ORDER BY fetched_at DESC, file_id DESC
)
SELECT request_id, season, div_code,
    CASE
        WHEN first_day IS NULL THEN 'bad_season'
        WHEN verdict = 'accepted' THEN 'loaded'
        WHEN verdict <> 'missing' THEN 'rejected'
        ELSE 'missing'
    END AS status,
    file_id,
    if(status = 'loaded', row_count, 0) AS rows_loaded,
    if(status = 'loaded', row_count - dated_rows, 0) AS rows_undated,
    status = 'loaded' AND 1 = row_number() OVER (
        PARTITION BY season, div_code, status ORDER BY fetched_at DESC, file_id DESC
    ) AS is_current
FROM wanted
LEFT JOIN newest USING (request_id, season, div_code)
LEFT JOIN ${valid_seasons} USING (season)
WHERE div_code IS NOT NULL
