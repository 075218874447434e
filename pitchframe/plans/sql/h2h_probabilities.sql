-- uses: named_fixtures, name_records
SELECT DISTINCT home_team, away_team, coalesce(n, 0) AS match_count, coalesce(ph, 0.45) AS home_win,
       coalesce(pd, 0.25) AS draw, coalesce(pa, 0.30) AS away_win
FROM named_fixtures LEFT JOIN name_records USING (home_name, away_name)
WHERE home_team IS NOT NULL AND away_team IS NOT NULL
