WITH judged AS (
    SELECT season, div_code, match_date, column_name, value, if(
        column_name LIKE 'odds%',
        regexp_full_match(value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(value AS DOUBLE)) IS TRUE,
        regexp_full_match(value, '[\s\v]*[+-]?\d+[\s\v]*') AND TRY_CAST(value AS INTEGER) IS NOT NULL
    ) AS is_readable
    FROM (
        UNPIVOT raw_matches ON COLUMNS('goals|shots|corners|fouls|yellows|reds|odds')
        INTO NAME column_name VALUE value
    )
)
SELECT season, div_code, column_name, count(*) AS filled_rows,
    count(*) FILTER (NOT is_readable) AS unreadable_rows, min(value) FILTER (NOT is_readable) AS example,
    bool_or(NOT is_readable AND match_date IS NOT NULL AND column_name LIKE 'ft%') AS fails_build
FROM judged
GROUP BY season, div_code, column_name
HAVING unreadable_rows > 0
