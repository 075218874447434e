-- uses: alias_targets
WITH ids AS (
    SELECT team_api_id FROM teams WHERE team_long_name IN (
        SELECT coalesce(target, team_name)
        FROM league_tables LEFT JOIN alias_targets ON alias = team_name))
SELECT * FROM (
    SELECT match_id, (home_team_api_id IN (FROM ids)) IS TRUE AS home_is_current,
           (away_team_api_id IN (FROM ids)) IS TRUE AS away_is_current
    FROM match_history)
WHERE home_is_current OR away_is_current
