-- uses: match_sides
SELECT match_id, is_home, match_date, team AS team_api_id, opponent AS opponent_api_id,
       t.team_long_name AS team_name, o.team_long_name AS opponent_name,
       gf AS goals_for, ga AS goals_against,
       CASE WHEN gf > ga OR (NOT scored AND NOT is_home) THEN 'win' WHEN gf = ga THEN 'draw'
            ELSE 'loss' END AS result,
       CASE result WHEN 'win' THEN 1 WHEN 'draw' THEN 0.5 ELSE 0 END::DOUBLE AS form_score,
       pts AS points
FROM match_sides
LEFT JOIN teams t ON t.team_api_id = team
LEFT JOIN teams o ON o.team_api_id = opponent
