WITH staged AS ${stg_matches}
SELECT 'div_code' AS column_name, div_code AS value, count(*) AS row_count
FROM staged ANTI JOIN divisions USING (div_code)
GROUP BY ALL
UNION ALL
SELECT 'full_time_result', full_time_result, count(*)
FROM staged WHERE full_time_result NOT IN ('H', 'D', 'A')
GROUP BY ALL
