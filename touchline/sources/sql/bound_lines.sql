-- The data lines with `feed`, their values in raw column order, and their parsed date.
WITH bound AS (
    SELECT file_id, line_no, line, len(fields) > len(header) AS is_overlong,
        list(if(fields[list_position(header, name)] IN (
            -- What the feed writes for a missing value.
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, fields[list_position(header, name)]) ORDER BY place) AS feed
    FROM ${split_lines}, ${contract_headers}
    WHERE NOT is_header
    GROUP BY ALL
)
SELECT *,
    regexp_extract(feed[2], '^[\s\v\pZ]*(\d\d?)/(\d\d?)/(\d{4}|\d\d)[\s\v\pZ]*$', ['d', 'm', 'y']) AS written,
    TRY_CAST(written['y'] AS INTEGER) AS y,
    TRY(make_date(
        CASE WHEN length(written['y']) = 4 THEN nullif(y, 0) WHEN y >= 69 THEN 1900 + y ELSE 2000 + y END,
        written['m']::INTEGER, written['d']::INTEGER
    )) AS match_date
FROM bound
