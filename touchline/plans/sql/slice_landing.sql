SELECT DISTINCT ON (season, div_code) season, div_code, file_id,
    row_count AS landed_rows, strlen(body) AS archive_bytes, sha256(body) AS archive_sha256
FROM feed_files JOIN ${feed_file_gate} USING (file_id, season, div_code)
WHERE verdict = 'accepted'
ORDER BY fetched_at DESC, file_id DESC
