-- Every row of every model as text, without its load stamp, under its key.
SELECT 'stg_matches' AS model, (match_date, home_team, away_team)::VARCHAR AS id, t::VARCHAR AS content
FROM (SELECT * EXCLUDE (_loaded_at, _source_file) FROM ${stg_matches}) AS t
UNION ALL SELECT 'dim_team', team_key, t::VARCHAR FROM ${dim_team} AS t
UNION ALL SELECT 'dim_season', season_key, t::VARCHAR FROM ${dim_season} AS t
UNION ALL SELECT 'fct_match', match_key, t::VARCHAR FROM (SELECT * EXCLUDE (_loaded_at) FROM ${fct_match}) AS t
UNION ALL SELECT 'fct_team_match', match_key || is_home, t::VARCHAR FROM ${fct_team_match} AS t
UNION ALL SELECT 'fct_team_form', match_key || is_home, t::VARCHAR FROM ${fct_team_form} AS t
UNION ALL SELECT 'league_table', (season, div_code, team_key)::VARCHAR, t::VARCHAR FROM ${league_table} AS t
