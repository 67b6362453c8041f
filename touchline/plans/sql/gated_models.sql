-- The models of one gated build.
SELECT model, min(checks.status) AS status,
    max(row_count) FILTER (checks.status <> 'skipped') AS row_count,
    max(checks_failed) FILTER (checks.status <> 'skipped') AS checks_failed
FROM ${warehouse_build} JOIN ${gated_checks} AS checks USING (model)
GROUP BY model
