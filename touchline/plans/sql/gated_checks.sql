-- Every check of a gated build: skipped if any model upstream of its own has a failing check.
WITH RECURSIVE checks AS (
    SELECT * FROM (FROM ${staging_checks} UNION ALL FROM ${mart_checks})
), parents (child, model) AS (
    VALUES ('stg_matches', 'raw_matches'), ('dim_team', 'stg_matches'), ('dim_season', 'stg_matches'),
        ('fct_match', 'stg_matches'), ('fct_match', 'dim_team'), ('fct_team_match', 'fct_match'),
        ('fct_team_form', 'fct_team_match'), ('league_table', 'fct_team_match')
), blocked (model) AS (
    SELECT child FROM parents JOIN checks USING (model) WHERE status = 'fail'
    UNION
    SELECT child FROM parents JOIN blocked USING (model)
)
SELECT model, column_name, rule, if(model IN (FROM blocked), NULL, failures) AS failures,
    if(model IN (FROM blocked), 'skipped', status || 'ed') AS status
FROM checks
