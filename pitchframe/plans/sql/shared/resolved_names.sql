-- Provider and club names mapped by alias, exact match or shared tokens.
-- uses: alias_targets, known_names, name_tokens
WITH asked AS (
    SELECT team_name AS name FROM league_tables UNION SELECT current_club_name FROM players),
best AS (
    SELECT p.name, c.name AS candidate, count(*) AS shared
    FROM (FROM name_tokens SEMI JOIN asked USING (name)) p
    JOIN (FROM name_tokens SEMI JOIN known_names USING (name)) c USING (token)
    GROUP BY p.name, c.name
    QUALIFY row_number() OVER (PARTITION BY p.name ORDER BY count(*) DESC, c.name) = 1)
SELECT q.name, coalesce(a.target, k.name, b.candidate) AS resolved_name,
       CASE WHEN a.target IS NOT NULL THEN 'alias' WHEN k.name IS NOT NULL THEN 'exact'
            WHEN b.candidate IS NOT NULL THEN 'tokens' ELSE 'none' END AS method,
       CASE WHEN method = 'tokens' THEN b.shared::INT END AS shared_tokens
FROM asked q
LEFT JOIN alias_targets a ON a.alias = q.name
LEFT JOIN known_names k ON k.name = q.name
LEFT JOIN best b ON b.name = q.name
WHERE q.name IS NOT NULL
