-- The non-empty lines of the available downloads, split into fields, each with its file's header.
WITH files AS (
    SELECT file_id, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM feed_files
    WHERE http_status = 200 AND length(body) >= 100
), split AS (
    SELECT file_id, line_no::INTEGER AS line_no, line, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE line <> ''
)
SELECT *, line_no = header_no AS is_header
FROM split
JOIN (
    SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS header FROM split GROUP BY ALL
) USING (file_id)
