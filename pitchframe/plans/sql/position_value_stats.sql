-- uses: player_profiles
SELECT sub_position, count(*) AS player_count, count(value) AS value_count,
       round_even(100 * sum(value) / count(value), 0) / 100 AS mean_value,
       median(value) AS median_value
FROM player_profiles WHERE sub_position IS NOT NULL GROUP BY sub_position
