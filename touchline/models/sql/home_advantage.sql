SELECT team_key, div_code, season,
    avg(CASE WHEN is_home THEN points END) AS ppg_home,
    avg(CASE WHEN NOT is_home THEN points END) AS ppg_away,
    ppg_home - ppg_away AS home_advantage
FROM ${fct_team_match}
GROUP BY team_key, div_code, season
