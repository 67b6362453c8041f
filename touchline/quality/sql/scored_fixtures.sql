-- The register's last complete entry for each match of each slice.
SELECT DISTINCT ON (season, div_code, match_date, home_team, away_team) *
FROM (SELECT * REPLACE (trim(home_team, ' ') AS home_team, trim(away_team, ' ') AS away_team) FROM fixtures)
WHERE COLUMNS(* EXCLUDE (status)) IS NOT NULL
ORDER BY fixture_id DESC
