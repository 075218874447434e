-- uses: resolved_names
SELECT name AS team_name, resolved_name, method, shared_tokens
FROM resolved_names SEMI JOIN league_tables t ON t.team_name = name
