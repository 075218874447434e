-- uses: club_value_stats, resolved_names, match_sides
SELECT current_club_name, resolved_name, total_value AS squad_value, count(s.match_id) AS games,
       avg(s.pts) AS points_per_game
FROM club_value_stats JOIN resolved_names r ON r.name = current_club_name
LEFT JOIN teams t ON t.team_long_name = resolved_name
LEFT JOIN match_sides s ON s.team = t.team_api_id AND s.scored AND s.season = '2024/2025'
GROUP BY ALL
