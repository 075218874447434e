-- For each side of a match, its five newest results of strictly earlier dates: at any venue, and at
-- the same venue. i is 1 for the newest.
-- uses: match_sides
WITH numbered AS (
    SELECT *,
           count(*) FILTER (scored) OVER (
               PARTITION BY team, venue ORDER BY match_date, match_id) AS result_no,
           count(*) FILTER (scored) OVER (PARTITION BY team, venue ORDER BY match_date)
               - count(*) FILTER (scored) OVER (PARTITION BY team, venue, match_date) AS earlier
    FROM (SELECT *, unnest(['any', is_home::VARCHAR]) AS venue FROM match_sides))
SELECT s.match_id, s.is_home, s.venue = 'any' AS anywhere, s.i, e.gf, e.ga, e.pts
FROM (SELECT *, unnest(range(1, 6)) AS i FROM numbered) s
JOIN numbered e
    ON e.scored AND e.team = s.team AND e.venue = s.venue AND e.result_no = s.earlier + 1 - s.i
