WITH wins AS (
    SELECT *, unnest(['H', 'A']) AS code,
        unnest([home_team, away_team]) AS winner, unnest([away_team, home_team]) AS loser,
        unnest([odds_home, odds_away]) AS winner_odds, unnest([odds_away, odds_home]) AS loser_odds
    FROM ${stg_matches}
)
SELECT season, div_code,
    row_number() OVER (PARTITION BY season, div_code ORDER BY winner_odds DESC, match_date, match_key)::INTEGER
        AS place,
    match_key, match_date, winner, loser, winner_odds, loser_odds
FROM wins
WHERE code = full_time_result AND 1 <= loser_odds AND loser_odds < winner_odds AND winner_odds <= 100
QUALIFY place <= 3
