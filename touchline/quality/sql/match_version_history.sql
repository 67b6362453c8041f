WITH reports AS (
    SELECT DISTINCT ON (match_key, _loaded_at) *, (home_goals, away_goals, full_time_result) AS score
    FROM ${ordered_versions over stored_and_landed}
    ORDER BY tie_break DESC
), spells AS (
    SELECT match_key, home_goals, away_goals, full_time_result, min(_loaded_at) AS valid_from, count(*) AS loads
    FROM (
        SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY _loaded_at)
            - row_number() OVER (PARTITION BY match_key, score ORDER BY _loaded_at) AS island
        FROM reports
    )
    GROUP BY match_key, home_goals, away_goals, full_time_result, island
)
SELECT match_key, (row_number() OVER history)::INTEGER AS version_no, home_goals, away_goals, full_time_result,
    valid_from, lead(valid_from) OVER history AS valid_to, loads
FROM spells
WINDOW history AS (PARTITION BY match_key ORDER BY valid_from)
