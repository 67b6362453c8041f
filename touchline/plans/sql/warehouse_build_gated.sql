SELECT 'as_is' AS run, * FROM ${gated_models}
UNION ALL
SELECT 'quarantined', * FROM ${gated_models over clean_raw}
