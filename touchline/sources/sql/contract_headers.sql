-- The feed's CSV headers, numbered in the order of the raw columns.
SELECT * FROM unnest([
    'Div', 'Date', 'Time', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR', 'HTHG', 'HTAG', 'HTR',
    'HS', 'AS', 'HST', 'AST', 'HC', 'AC', 'HF', 'AF', 'HY', 'AY', 'HR', 'AR',
    'B365H', 'B365D', 'B365A', 'Referee'
]) WITH ORDINALITY AS headers (name, place)
