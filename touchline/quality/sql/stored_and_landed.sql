-- The rows of the raw table and of the landing area together.
SELECT * FROM raw_matches UNION ALL SELECT * FROM landed_matches
