SELECT match_key, season, div_code, match_date, home_team, away_team FROM ${stg_matches} WHERE home_team = away_team
