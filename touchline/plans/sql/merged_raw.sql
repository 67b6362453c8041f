-- Raw rows that give, in a full build, the same fact as merging the enclosing statement's `new_raw`.
WITH merged AS (SELECT match_key FROM ${merge_source})
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM raw_matches UNION ALL SELECT *, true FROM new_raw)
WHERE is_new = (md5(match_date || '-' || trim(home_team, ' ') || '-' || trim(away_team, ' ')) IN (FROM merged))
