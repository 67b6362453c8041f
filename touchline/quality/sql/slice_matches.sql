-- The landed slices, each deduplicated on its own, with every match's values as a list of cells.
WITH latest AS (
    SELECT DISTINCT ON (season, div_code, match_date, home_team, away_team) *
    FROM ${ordered_versions} SEMI JOIN landed_matches USING (season, div_code)
    ORDER BY _loaded_at DESC, tie_break DESC
)
SELECT season, div_code, match_date, home_team, away_team,
    map_entries(to_json(compared)::MAP(VARCHAR, VARCHAR)) AS cells
FROM (SELECT * EXCLUDE (_loaded_at, _source_file, tie_break) FROM latest) AS compared
