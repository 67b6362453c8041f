-- The typed rows with `tie_break`, which is greatest for the row that wins among equal load times.
SELECT *, -row_number() OVER (
    ORDER BY _source_file DESC, season DESC, div_code DESC, kickoff_time DESC,
        home_goals DESC, away_goals DESC, full_time_result DESC, ht_home_goals DESC, ht_away_goals DESC,
        home_shots DESC, away_shots DESC, home_shots_on_target DESC, away_shots_on_target DESC,
        home_corners DESC, away_corners DESC, home_fouls DESC, away_fouls DESC,
        home_yellows DESC, away_yellows DESC, home_reds DESC, away_reds DESC,
        odds_home DESC, odds_draw DESC, odds_away DESC, referee DESC
) AS tie_break
FROM ${typed_rows}
