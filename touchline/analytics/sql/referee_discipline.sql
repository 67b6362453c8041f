WITH used AS (
    SELECT *, home_yellows::BIGINT + away_yellows + home_reds + away_reds AS cards,
        avg(cards) OVER (PARTITION BY season, div_code) AS league_average
    FROM ${fct_match}
    WHERE COLUMNS('yellows|reds') >= 0
)
SELECT season, div_code, referee, count(*) AS matches,
    (sum(home_yellows) + sum(away_yellows))::BIGINT AS yellows, (sum(home_reds) + sum(away_reds))::BIGINT AS reds,
    avg(cards) AS cards_per_match, league_average AS league_cards_per_match,
    (sum(away_yellows) + sum(away_reds)) / nullif(sum(cards), 0) AS away_card_share
FROM used
WHERE referee IS NOT NULL
GROUP BY ALL
