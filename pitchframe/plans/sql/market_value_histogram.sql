-- Edges are compared in units of 1/100, in which they are whole numbers.
-- uses: player_profiles
WITH extent AS (
    SELECT 2 * min(value)::HUGEINT - (min(value) = max(value))::INT AS lo,
           2 * max(value)::HUGEINT + (min(value) = max(value))::INT AS hi
    FROM player_profiles HAVING count(value) > 0),
bins AS (
    SELECT bin_no, 50 * lo + (bin_no - 1) * (hi - lo) AS low, 50 * lo + bin_no * (hi - lo) AS high
    FROM (SELECT *, unnest(range(1, 51)) AS bin_no FROM extent))
SELECT bin_no::INT AS bin_no, low / 100 AS lower_edge, high / 100 AS upper_edge,
       count(value) AS player_count
FROM bins LEFT JOIN player_profiles
    ON 100 * value::HUGEINT >= low AND (100 * value::HUGEINT < high OR bin_no = 50)
GROUP BY ALL
