-- uses: player_profiles
SELECT current_club_name, count(value) AS value_count,
       round_even(100 * sum(value) / count(value), 0) / 100 AS mean_value,
       coalesce(sum(value), 0)::BIGINT AS total_value
FROM player_profiles WHERE current_club_name IS NOT NULL GROUP BY current_club_name
