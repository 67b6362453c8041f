WITH counted AS (
    SELECT request_id, coalesce(nullif(requests.season, ''), '2627') AS season, count(status) AS requested,
        count(*) FILTER (status = 'loaded') AS loaded,
        count(*) FILTER (status = 'missing') AS missing,
        count(*) FILTER (status = 'rejected') AS rejected,
        coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded
    FROM load_requests AS requests LEFT JOIN ${season_load} USING (request_id)
    GROUP BY ALL
)
SELECT counted.*,
    CASE WHEN first_day IS NULL OR requested = 0 THEN 2 WHEN rejected = 0 AND loaded > 0 THEN 0 ELSE 1 END
        AS exit_code
FROM counted LEFT JOIN ${valid_seasons} USING (season)
