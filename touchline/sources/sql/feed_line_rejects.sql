SELECT file_id, line_no, season, div_code,
    CASE
        WHEN is_overlong THEN 'too_many_fields'
        WHEN feed[4] IS NULL OR feed[5] IS NULL THEN 'no_team'
        WHEN match_date IS NULL THEN 'bad_date'
    END AS reason,
    line
FROM ${bound_lines} JOIN feed_files USING (file_id)
WHERE reason IS NOT NULL
