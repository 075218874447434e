-- uses: player_profiles
WITH boxes AS (
    SELECT sub_position, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM player_profiles GROUP BY sub_position)
SELECT sub_position, q1, median, q3, min(value) FILTER (inside) AS lower_whisker,
       max(value) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM player_profiles JOIN boxes USING (sub_position) WHERE value IS NOT NULL)
GROUP BY ALL
