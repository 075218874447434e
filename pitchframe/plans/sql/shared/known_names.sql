-- The names in the match database.
SELECT DISTINCT team_long_name AS name FROM teams WHERE team_long_name IS NOT NULL
