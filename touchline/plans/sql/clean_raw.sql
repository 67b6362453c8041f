-- The raw table with every version of a quarantined match undated, which keeps it out of staging.
SELECT raw.* REPLACE (if(reasons IS NULL, raw.match_date, NULL) AS match_date)
FROM raw_matches AS raw
LEFT JOIN ${staging_quarantine} AS bad ON bad.match_date = raw.match_date
    AND bad.home_team = trim(raw.home_team, ' ') AND bad.away_team = trim(raw.away_team, ' ')
