-- The raw rows of valid seasons.
SELECT * FROM raw_matches SEMI JOIN ${valid_seasons} USING (season)
