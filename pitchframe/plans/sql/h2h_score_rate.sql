-- uses: named_matches
SELECT name_a, name_b, count(match_id) AS match_count,
       avg(CASE WHEN hg > ag THEN 1 WHEN hg = ag OR match_id IS NULL THEN 0.5 ELSE 0 END::DOUBLE)
           AS win_rate
FROM (SELECT DISTINCT least(home_team, away_team) AS name_a,
                      greatest(home_team, away_team) AS name_b
      FROM fixtures WHERE home_team IS NOT NULL AND away_team IS NOT NULL)
LEFT JOIN (FROM named_matches WHERE home_name IS NOT NULL AND away_name IS NOT NULL)
    ON name_a = least(home_name, away_name) AND name_b = greatest(home_name, away_name)
GROUP BY name_a, name_b
