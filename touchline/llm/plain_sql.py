"""DuckDB reference queries for tests, covering the logic expressible in plain SQL. Not designed to scale."""

TEXT_STATISTICS_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS content
        FROM numbered WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    ), resolved AS (
        SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), page_id) AS response
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(response = page_id, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
    FROM resolved
"""
