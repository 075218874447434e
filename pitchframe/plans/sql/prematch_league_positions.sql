-- uses: current_matches
WITH sides AS (
    SELECT match_id, league_id, season, match_date, unnest([true, false]) AS is_home,
           unnest([home, away]) AS team, unnest([hg - ag, ag - hg]) AS margin
    FROM current_matches WHERE stage IS NOT NULL),
totals AS (
    SELECT k.league_id, k.season, k.match_date, s.team,
           count(margin) FILTER (s.match_date < k.match_date) AS played,
           sum(CASE WHEN s.match_date >= k.match_date THEN 0
                    WHEN margin > 0 THEN 3 WHEN margin = 0 THEN 1 ELSE 0 END)::BIGINT AS points,
           coalesce(sum(margin) FILTER (s.match_date < k.match_date), 0)::BIGINT AS goal_diff
    FROM (SELECT DISTINCT league_id, season, match_date FROM sides) k
    JOIN sides s USING (league_id, season)
    GROUP BY k.league_id, k.season, k.match_date, s.team),
placed AS (
    SELECT *, rank() OVER from_top AS position, max(points) OVER from_top - points AS behind
    FROM totals
    WINDOW from_top AS (
        PARTITION BY league_id, season, match_date ORDER BY points DESC, goal_diff DESC)),
seen AS (SELECT * FROM sides JOIN placed USING (league_id, season, match_date, team))
SELECT match_id,
       h.played AS home_played, h.points AS home_points, h.goal_diff AS home_goal_diff,
       h.position AS home_position, h.behind AS home_points_behind,
       a.played AS away_played, a.points AS away_points, a.goal_diff AS away_goal_diff,
       a.position AS away_position, a.behind AS away_points_behind
FROM seen h JOIN seen a USING (match_id) WHERE h.is_home AND NOT a.is_home
