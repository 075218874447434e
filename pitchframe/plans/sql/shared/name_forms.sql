-- The weighted form of each name over its five newest matches.
-- uses: named_matches
SELECT name, count(*) AS games, sum(pts / i) / (3 * sum(1 / i)) AS form
FROM (
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY match_date DESC, match_id DESC) AS i,
           CASE WHEN (name = home_name AND hg > ag) OR (name = away_name AND ag > hg) THEN 3
                WHEN hg = ag THEN 1 ELSE 0 END AS pts
    FROM (SELECT *, unnest(list_distinct([home_name, away_name])) AS name FROM named_matches))
WHERE i <= 5 GROUP BY name
