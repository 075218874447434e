-- Usable matches with the names of both teams.
-- uses: usable_matches
SELECT m.*, h.team_long_name AS home_name, a.team_long_name AS away_name
FROM usable_matches m
LEFT JOIN teams h ON h.team_api_id = m.home
LEFT JOIN teams a ON a.team_api_id = m.away
