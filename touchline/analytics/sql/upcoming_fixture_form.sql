WITH scheduled AS (
    SELECT * REPLACE (trim(home_team, ' ') AS home_team, trim(away_team, ' ') AS away_team)
    FROM fixtures
    WHERE status = 'scheduled' AND (match_date || home_team || away_team) IS NOT NULL
), sides AS (
    SELECT fixture_id, season, div_code, match_date,
        unnest([md5(home_team), md5(away_team)]) AS team_key, unnest([true, false]) AS at_home
    FROM scheduled
), form AS (
    SELECT fixture_id, at_home, position, arg_max(played.points, n, 5) AS recent
    FROM sides
    LEFT JOIN ${league_table} USING (season, div_code, team_key)
    LEFT JOIN ${numbered_team_matches} AS played
        ON played.team_key = sides.team_key AND played.match_date < sides.match_date
    GROUP BY ALL
)
SELECT fixture_id, match_date, home_team, away_team,
    coalesce(len(home.recent), 0) AS home_recent_matches, coalesce(len(away.recent), 0) AS away_recent_matches,
    list_sum(home.recent)::BIGINT AS home_points_last_5, list_sum(away.recent)::BIGINT AS away_points_last_5,
    home.position AS home_position, away.position AS away_position
FROM scheduled
JOIN (FROM form WHERE at_home) AS home USING (fixture_id)
JOIN (FROM form WHERE NOT at_home) AS away USING (fixture_id)
