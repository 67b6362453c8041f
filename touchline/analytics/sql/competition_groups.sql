WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([home_team, away_team]) AS reached, unnest([away_team, home_team]) AS onward
    FROM ${stg_matches}
    WHERE home_team <> '' AND away_team <> ''
), reach (team_key, team_name, reached) AS (
    SELECT team_key, team_name, team_name FROM ${dim_team}
    UNION
    SELECT team_key, team_name, onward FROM reach JOIN links USING (reached)
)
SELECT team_key, team_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
