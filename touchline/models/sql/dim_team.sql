SELECT md5(team_name) AS team_key, team_name,
    min(match_date) AS first_match_date, max(match_date) AS last_match_date
FROM (SELECT unnest([home_team, away_team]) AS team_name, match_date FROM ${stg_matches})
GROUP BY team_name
