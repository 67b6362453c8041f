-- The raw rows of each match's earliest load.
SELECT * FROM raw_matches
QUALIFY _loaded_at = min(_loaded_at) OVER (PARTITION BY match_date, trim(home_team, ' '), trim(away_team, ' '))
