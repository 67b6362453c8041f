WITH sides AS ${fct_team_match}, form AS (
    SELECT this.*, (this.match_date - earlier.match_date)::INTEGER AS rest_days
    FROM ${fct_team_form} AS this
    ASOF LEFT JOIN sides AS earlier ON earlier.team_key = this.team_key AND earlier.match_date < this.match_date
)
SELECT match_key, fact.match_date, home_team_key, away_team_key,
    home.points_last_5 AS home_points_last_5, away.points_last_5 AS away_points_last_5,
    home.rest_days AS home_rest_days, away.rest_days AS away_rest_days, meetings.*
FROM ${fct_match} AS fact
JOIN (FROM form WHERE is_home) AS home USING (match_key)
JOIN (FROM form WHERE NOT is_home) AS away USING (match_key),
LATERAL (
    SELECT count(*) AS prior_meetings, count(*) FILTER (result = 'W') AS prior_wins,
        count(*) FILTER (result = 'D') AS prior_draws, count(*) FILTER (result = 'L') AS prior_losses
    FROM sides
    WHERE team_key = home_team_key AND opponent_key = away_team_key AND match_date < fact.match_date
) AS meetings
