-- The team matches with `n`, their number in the team's playing order.
SELECT *, row_number() OVER (PARTITION BY team_key ORDER BY match_date, match_key, is_home DESC) AS n
FROM ${fct_team_match}
