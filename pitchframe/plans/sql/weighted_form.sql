-- uses: alias_targets, name_forms
SELECT team_name, coalesce(games, 0)::INT AS games, coalesce(form, 0) AS form
FROM (SELECT DISTINCT team_name FROM league_tables WHERE team_name IS NOT NULL)
LEFT JOIN alias_targets ON alias = team_name
LEFT JOIN name_forms ON name = coalesce(target, team_name)
