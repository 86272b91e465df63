-- Latest loaded game date, compared as text.
SELECT max(official_date) AS mark FROM raw_games
