WITH lines AS ${bound_lines}
SELECT file_id, line_no,
    feed[1] AS div_raw, feed[2] AS date_raw, feed[3] AS time_raw, feed[4] AS home_team, feed[5] AS away_team,
    feed[6] AS ft_home_goals, feed[7] AS ft_away_goals, feed[8] AS ft_result,
    feed[9] AS ht_home_goals, feed[10] AS ht_away_goals, feed[11] AS ht_result,
    feed[12] AS home_shots, feed[13] AS away_shots,
    feed[14] AS home_shots_on_target, feed[15] AS away_shots_on_target,
    feed[16] AS home_corners, feed[17] AS away_corners, feed[18] AS home_fouls, feed[19] AS away_fouls,
    feed[20] AS home_yellows, feed[21] AS away_yellows, feed[22] AS home_reds, feed[23] AS away_reds,
    feed[24] AS odds_home, feed[25] AS odds_draw, feed[26] AS odds_away, feed[27] AS referee,
    match_date, season, div_code, fetched_at AS _loaded_at, source_url AS _source_file
FROM lines JOIN feed_files USING (file_id)
WHERE feed[4] IS NOT NULL AND feed[5] IS NOT NULL
    AND file_id NOT IN (SELECT file_id FROM lines WHERE is_overlong)
