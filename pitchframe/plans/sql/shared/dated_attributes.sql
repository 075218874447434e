-- Tactical ratings with a team and a readable date.
SELECT *, instant(a.date) AS rated_at
FROM team_attributes a WHERE rated_at IS NOT NULL AND team_api_id IS NOT NULL
