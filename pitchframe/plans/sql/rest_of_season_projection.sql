-- uses: current_sides
WITH counted AS (
    SELECT * FROM current_sides WHERE season = '2024/2025' AND stage IS NOT NULL AND scored),
forms AS (
    SELECT team, sum(pts / i) / (3 * sum(1 / i)) AS form
    FROM (SELECT team, pts,
                 row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) AS i
          FROM match_sides)
    WHERE i <= 5 GROUP BY team),
records AS (
    SELECT home, away, count(*) FILTER (hg > ag) / count(*) AS ph,
           count(*) FILTER (hg < ag) / count(*) AS pa
    FROM usable_matches GROUP BY home, away),
entrants AS (
    SELECT league_id, team, form, sum(pts)::BIGINT AS points
    FROM counted JOIN forms USING (team) GROUP BY ALL),
games AS (
    SELECT x.league_id, x.team AS host, y.team AS visitor,
           0.7 * (0.2 * coalesce(ph, 0.45) + 0.65 * x.form + 0.0675) + 0.135 AS h,
           0.7 * (0.2 * coalesce(pa, 0.30) + 0.65 * y.form) + 0.09 AS a,
           greatest(1 - h - a, 0) AS d
    FROM entrants x JOIN entrants y ON y.league_id = x.league_id AND y.team <> x.team
    LEFT JOIN records r ON r.home = x.team AND r.away = y.team
    ANTI JOIN counted c ON c.league_id = x.league_id AND c.home = x.team AND c.away = y.team),
to_come AS (
    SELECT league_id, unnest([host, visitor]) AS team,
           (3 * unnest([h, a]) + d) / (h + d + a) AS expected
    FROM games),
totals AS (
    SELECT league_id, team, points, count(expected) AS remaining,
           points + coalesce(sum(expected), 0) AS expected_points
    FROM entrants LEFT JOIN to_come USING (league_id, team) GROUP BY league_id, team, points)
SELECT league_id, team AS team_api_id,
       row_number() OVER (PARTITION BY league_id ORDER BY round(expected_points, 6) DESC, team)
           AS position,
       points, remaining, expected_points
FROM totals
