SELECT 'h2h' AS table_name, count(*) AS row_count FROM ${h2h}
UNION ALL
SELECT 'home_advantage', count(*) FROM ${home_advantage}
