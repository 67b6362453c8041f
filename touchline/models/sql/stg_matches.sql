SELECT DISTINCT ON (match_date, home_team, away_team) * EXCLUDE (tie_break)
FROM ${ordered_versions}
ORDER BY _loaded_at DESC, tie_break DESC
