-- The rows that a merge into the fact of raw_matches takes from the enclosing statement's `new_raw`.
SELECT *
FROM (WITH raw_matches AS (FROM new_raw) FROM ${fct_match})
WHERE _loaded_at + INTERVAL 72 HOURS > (
    SELECT ifnull(max(_loaded_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM ${fct_match}
)
