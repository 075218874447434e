SELECT match_id, problem
FROM (
    SELECT match_id, unnest([
        CASE WHEN instant(m.date) IS NULL THEN 'bad_date' END,
        CASE WHEN home_team_api_id IS NULL OR away_team_api_id IS NULL THEN 'missing_team' END,
        CASE WHEN home_team_api_id = away_team_api_id THEN 'same_team' END,
        CASE WHEN home_team_api_id IS DISTINCT FROM h.team_api_id
               OR away_team_api_id IS DISTINCT FROM a.team_api_id THEN 'unknown_team' END,
        CASE WHEN home_team_goal IS NULL OR away_team_goal IS NULL THEN 'missing_goal' END,
        CASE WHEN home_team_goal < 0 OR away_team_goal < 0 THEN 'negative_goal' END]) AS problem
    FROM match_history m
    LEFT JOIN teams h ON h.team_api_id = home_team_api_id
    LEFT JOIN teams a ON a.team_api_id = away_team_api_id)
WHERE problem IS NOT NULL
