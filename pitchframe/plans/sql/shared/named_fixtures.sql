-- Fixtures with the historical names of both sides.
-- uses: alias_targets
SELECT f.*, coalesce(h.target, home_team) AS home_name, coalesce(a.target, away_team) AS away_name
FROM fixtures f
LEFT JOIN alias_targets h ON h.alias = f.home_team
LEFT JOIN alias_targets a ON a.alias = f.away_team
