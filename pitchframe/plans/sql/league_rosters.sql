SELECT league_id, count(*)::INT AS team_count,
       list(team_long_name ORDER BY team_long_name) AS team_names
FROM teams WHERE league_id IS NOT NULL AND team_long_name IS NOT NULL GROUP BY league_id
