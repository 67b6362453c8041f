WITH stored AS ${fct_match}, candidates AS ${fct_match over slice_replace}, changes AS (
    FROM candidates SEMI JOIN (
        SELECT * EXCLUDE (_loaded_at) FROM candidates EXCEPT SELECT * EXCLUDE (_loaded_at) FROM stored
    ) USING (match_key)
), lookbacks AS (
    SELECT days::INTEGER AS lookback_days, newest - to_hours(24 * days) AS watermark
    FROM generate_series(0, 30) AS lengths (days),
        (SELECT ifnull(max(_loaded_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS newest FROM stored)
)
SELECT *,
    (SELECT count(*) FROM candidates WHERE _loaded_at > watermark) AS selected_rows,
    (SELECT count(*) FROM changes WHERE _loaded_at > watermark) AS caught_changes,
    (SELECT count(*) FROM changes WHERE _loaded_at <= watermark) AS missed_changes
FROM lookbacks
