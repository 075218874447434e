-- uses: current_matches
SELECT c.match_date, c.home AS home_team_api_id, c.away AS away_team_api_id, c.match_id,
       c.hg AS home_team_goal, c.ag AS away_team_goal, count(*) AS entries,
       bool_or(e.hg IS DISTINCT FROM c.hg OR e.ag IS DISTINCT FROM c.ag) AS corrected
FROM current_matches c JOIN usable_matches e USING (match_date, home, away)
GROUP BY ALL
