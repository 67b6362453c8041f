WITH files AS (
    SELECT file_id, season, div_code, header AS names,
        lag(file_id) OVER (PARTITION BY div_code ORDER BY fetched_at, file_id) AS previous_id
    FROM feed_files
    LEFT JOIN (SELECT file_id, header FROM ${split_lines} WHERE is_header) USING (file_id)
    WHERE http_status = 200 AND length(body) >= 100
), findings AS (
    SELECT file_id, name AS header, if(list_contains(names, name), 'repeated', 'absent') AS finding
    FROM files, ${contract_headers}
    WHERE len([given FOR given IN names IF given = name]) IS DISTINCT FROM 1
    UNION
    SELECT file_id, given, 'unknown'
    FROM (SELECT file_id, unnest(names) AS given FROM files)
    WHERE given <> '' AND given NOT IN (SELECT name FROM ${contract_headers})
)
SELECT file_id, season, div_code, header, finding,
    header IN ('Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR') AS is_required,
    NOT EXISTS (
        FROM findings WHERE file_id = previous_id AND header = this.header AND finding = this.finding
    ) AS is_new
FROM findings AS this JOIN files USING (file_id)
