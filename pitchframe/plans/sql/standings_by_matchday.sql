-- uses: current_sides
WITH counted AS (SELECT * FROM current_sides WHERE scored AND stage IS NOT NULL),
totals AS (
    SELECT league_id, season, d.stage, team AS team_api_id,
           count(*) FILTER (c.stage <= d.stage) AS played,
           sum(if(c.stage <= d.stage, pts, 0))::BIGINT AS points,
           sum(if(c.stage <= d.stage, gf - ga, 0))::BIGINT AS goal_diff
    FROM counted c JOIN (SELECT DISTINCT league_id, season, stage FROM counted) d
        USING (league_id, season)
    GROUP BY ALL)
SELECT league_id, season, stage, team_api_id,
       row_number() OVER (PARTITION BY league_id, season, stage
                          ORDER BY points DESC, goal_diff DESC, team_api_id) AS position,
       played, points, goal_diff
FROM totals
