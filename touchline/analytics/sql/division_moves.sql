WITH homes AS (
    SELECT DISTINCT ON (team_key, season) team_key, season, year(first_day) AS year, div_code, position, tier
    FROM ${league_table} JOIN ${valid_seasons} USING (season) LEFT JOIN divisions USING (div_code)
    ORDER BY played DESC, div_code
)
SELECT team_key, team_name, later.season, earlier.div_code AS from_div, later.div_code AS to_div,
    earlier.position AS from_position, later.position AS to_position,
    CASE sign(later.tier - earlier.tier) WHEN -1 THEN 'promoted' WHEN 1 THEN 'relegated' ELSE 'other' END AS move
FROM homes AS earlier JOIN homes AS later USING (team_key) JOIN ${dim_team} USING (team_key)
WHERE later.year = earlier.year + 1 AND later.div_code <> earlier.div_code
