-- uses: pull_entries, alias_targets, current_sides
WITH newest AS (
    SELECT * FROM pull_entries
    QUALIFY dense_rank() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, pull_id DESC) = 1
        AND row_number() OVER (PARTITION BY pull_id, team_name ORDER BY entry_no) = 1)
SELECT n.league_id, n.team_name, n.played AS provider_played, n.points AS provider_points,
       count(s.match_id) AS history_played, coalesce(sum(s.pts), 0)::BIGINT AS history_points,
       (n.played = history_played AND n.points = history_points) IS TRUE AS agrees
FROM newest n
LEFT JOIN alias_targets a ON a.alias = n.team_name
LEFT JOIN teams t ON t.team_long_name = coalesce(a.target, n.team_name)
LEFT JOIN current_sides s ON s.team = t.team_api_id AND s.league_id = n.league_id AND s.scored
    AND s.season = '2024/2025' AND s.match_date < date_trunc('day', n.fetched_at)
WHERE n.team_name IS NOT NULL
GROUP BY n.league_id, n.team_name, n.played, n.points
