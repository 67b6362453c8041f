WITH played AS ${numbered_team_matches}
SELECT team_match_key, match_key, team_key, match_date, season, div_code, is_home,
    goals_for, goals_against, points, result, recent.*, so_far.*,
    rank() OVER (
        PARTITION BY season, div_code, match_date ORDER BY season_points DESC, season_gd DESC NULLS LAST
    )::INTEGER AS position_on_date
FROM played AS this,
LATERAL (
    SELECT sum(points)::BIGINT AS points_last_5, sum(goals_for)::BIGINT AS goals_for_last_5,
        sum(goals_against)::BIGINT AS goals_against_last_5, count(*) AS matches_in_window
    FROM played
    WHERE team_key = this.team_key AND n BETWEEN this.n - 5 AND this.n - 1
) AS recent,
LATERAL (
    SELECT sum(points)::BIGINT AS season_points, sum(goals_for::BIGINT - goals_against)::BIGINT AS season_gd,
        count(*)::INTEGER AS matches_played_season
    FROM played
    WHERE team_key = this.team_key AND season = this.season AND div_code = this.div_code AND n <= this.n
) AS so_far
