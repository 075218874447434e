-- uses: season_standings
WITH forms AS (
    SELECT team AS team_api_id, sum(pts / i) / (3 * sum(1 / i)) AS form
    FROM (SELECT team, pts,
                 row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) AS i
          FROM current_sides WHERE season = '2024/2025')
    WHERE i <= 5 GROUP BY team)
SELECT s.*, team_long_name, form
FROM season_standings s JOIN forms USING (team_api_id) LEFT JOIN teams USING (team_api_id)
WHERE season = '2024/2025'
