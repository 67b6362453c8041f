SELECT *
FROM (
    SELECT match_key, season, div_code, match_date, unnest([
        CASE WHEN full_time_result = 'H' AND home_goals <= away_goals
            OR full_time_result = 'D' AND home_goals <> away_goals
            OR full_time_result = 'A' AND home_goals >= away_goals THEN 'result_vs_goals' END,
        CASE WHEN ht_home_goals > home_goals OR ht_away_goals > away_goals THEN 'half_time_above_full_time' END,
        CASE WHEN home_shots_on_target > home_shots OR away_shots_on_target > away_shots
            THEN 'on_target_above_shots' END,
        CASE WHEN list_min([*COLUMNS('goals|shots|corners|fouls|yellows|reds')]) < 0 THEN 'negative_count' END
    ]) AS rule
    FROM ${stg_matches}
)
WHERE rule IS NOT NULL
