SELECT * FROM raw_matches ANTI JOIN landed_matches USING (season, div_code)
UNION ALL
SELECT * FROM landed_matches QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY season, div_code)
