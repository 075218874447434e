-- uses: earlier_results
WITH forms AS (
    SELECT match_id, sum(pts / i) FILTER (is_home) / (3 * sum(1 / i) FILTER (is_home)) AS fh,
           sum(pts / i) FILTER (NOT is_home) / (3 * sum(1 / i) FILTER (NOT is_home)) AS fa
    FROM earlier_results WHERE anywhere GROUP BY match_id),
results AS (SELECT * FROM usable_matches WHERE hg + ag IS NOT NULL),
records AS (
    SELECT m.match_id, avg((e.hg > e.ag)::INT) AS ph, avg((e.hg < e.ag)::INT) AS pa,
           CASE WHEN m.hg > m.ag THEN 'win' WHEN m.hg = m.ag THEN 'draw' ELSE 'loss' END AS outcome
    FROM results m
    LEFT JOIN results e ON e.home = m.home AND e.away = m.away AND e.match_date < m.match_date
    GROUP BY ALL),
odds AS (
    SELECT match_id, outcome,
           0.7 * (0.2 * coalesce(ph, 0.45) + 0.65 * coalesce(fh, 0) + 0.0675) + 0.135 AS home_win,
           0.7 * (0.2 * coalesce(pa, 0.30) + 0.65 * coalesce(fa, 0)) + 0.09 AS away_win,
           1 - home_win - away_win AS draw
    FROM records LEFT JOIN forms USING (match_id))
SELECT match_id, home_win, draw, away_win,
       CASE round(greatest(home_win, draw, away_win), 9)
           WHEN round(home_win, 9) THEN 'win' WHEN round(draw, 9) THEN 'draw' ELSE 'loss'
       END AS pick,
       outcome
FROM odds
