SELECT season, div_code, match_date, home_team, away_team
FROM ${stg_matches} AS staged
WHERE NOT EXISTS (
    FROM ${valid_seasons} WHERE season[1:2] = staged.season[1:2] AND match_date BETWEEN first_day AND last_day
)
