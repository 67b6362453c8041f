-- The hundred valid season codes, with their first and last days.
SELECT printf('%02d%02d', y, (y + 1) % 100) AS season,
    make_date(2000 + y, 7, 1) AS first_day, make_date(2001 + y, 6, 30) AS last_day
FROM range(100) AS years (y)
