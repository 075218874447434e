-- uses: player_profiles
SELECT age, count(*) AS player_count, avg(value) AS mean_value
FROM player_profiles WHERE age IS NOT NULL GROUP BY age
