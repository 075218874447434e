-- uses: current_sides
WITH records AS (
    SELECT league_id, season, team AS team_api_id, count(*) FILTER (scored) AS played,
           count(*) FILTER (gf > ga) AS wins, count(*) FILTER (gf = ga) AS draws,
           count(*) FILTER (gf < ga) AS losses,
           sum(if(scored, gf, 0))::BIGINT AS goals_for,
           sum(if(scored, ga, 0))::BIGINT AS goals_against,
           goals_for - goals_against AS goal_diff, 3 * wins + draws AS points
    FROM current_sides GROUP BY league_id, season, team)
SELECT league_id, season, team_api_id,
       row_number() OVER (PARTITION BY league_id, season
                          ORDER BY points DESC, goal_diff DESC, team_api_id) AS position,
       played, wins, draws, losses, goals_for, goals_against, goal_diff, points
FROM records
