WITH quotes AS (
    SELECT *, unnest(['H', 'D', 'A']) AS outcome, unnest([odds_home, odds_draw, odds_away]) AS price
    FROM ${fct_match}
    WHERE full_time_result IN ('H', 'D', 'A') AND COLUMNS('^odds_') BETWEEN 1 AND 100
)
SELECT season, outcome, list_max([band FOR band IN [1, 1.5, 2, 3, 5, 10] IF band <= price])::DOUBLE AS band_from,
    count(*) AS quotes, count(*) FILTER (outcome = full_time_result) AS hits, hits / count(*) AS hit_rate,
    avg((1 / price) / (1 / odds_home + 1 / odds_draw + 1 / odds_away)) AS implied_probability,
    coalesce(sum(price) FILTER (outcome = full_time_result), 0) / count(*) AS mean_payout
FROM quotes
GROUP BY season, outcome, band_from
