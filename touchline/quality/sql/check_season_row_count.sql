SELECT season, count(*) AS row_count, if(season = '2627', 'exempt', if(row_count >= 1500, 'pass', 'fail')) AS status
FROM ${fct_match}
GROUP BY season
