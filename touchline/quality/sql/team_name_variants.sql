WITH names AS (
    SELECT season, div_code, name, count(*) AS matches, lower(name) AS folded,
        [folded[:i - 1] || folded[i + 1:] FOR i IN generate_series(1, length(folded))] AS shortened
    FROM (SELECT season, div_code, unnest([home_team, away_team]) AS name FROM ${stg_matches})
    WHERE name <> ''
    GROUP BY season, div_code, name
)
SELECT season, div_code, a.name AS name_a, b.name AS name_b, (a.folded <> b.folded)::INTEGER AS distance,
    a.matches AS matches_a, b.matches AS matches_b
FROM names AS a JOIN names AS b USING (season, div_code)
WHERE a.name < b.name AND CASE length(a.folded) - length(b.folded)
    WHEN 1 THEN list_contains(a.shortened, b.folded)
    WHEN -1 THEN list_contains(b.shortened, a.folded)
    WHEN 0 THEN list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
END
