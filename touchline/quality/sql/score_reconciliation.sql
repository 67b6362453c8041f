WITH register AS ${scored_fixtures}, feed AS (FROM ${stg_matches} SEMI JOIN register USING (season, div_code))
SELECT season, div_code, match_date, home_team, away_team,
    CASE WHEN fixture_id IS NULL THEN 'only_feed' WHEN match_key IS NULL THEN 'only_register' ELSE 'score_differs' END
        AS issue,
    feed.home_goals AS feed_home_goals, feed.away_goals AS feed_away_goals,
    register.home_goals AS register_home_goals, register.away_goals AS register_away_goals
FROM feed FULL JOIN register USING (season, div_code, match_date, home_team, away_team)
WHERE (feed.home_goals = register.home_goals AND feed.away_goals = register.away_goals) IS NOT TRUE
