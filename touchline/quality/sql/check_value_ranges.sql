WITH fact AS ${fct_match}
SELECT match_key, season, div_code, match_date, 'home_goals' AS column_name, home_goals::DOUBLE AS value
FROM fact WHERE home_goals < 0 OR home_goals > 15
UNION ALL
SELECT match_key, season, div_code, match_date, 'odds_home', odds_home
FROM fact WHERE odds_home < 1 OR odds_home > 100
