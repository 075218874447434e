-- Matches with a readable date and two different teams.
SELECT match_id, league_id, season, stage, loaded_at, instant(m.date) AS match_date,
       home_team_api_id AS home, away_team_api_id AS away,
       home_team_goal AS hg, away_team_goal AS ag
FROM match_history m
WHERE match_date IS NOT NULL AND home_team_api_id <> away_team_api_id
