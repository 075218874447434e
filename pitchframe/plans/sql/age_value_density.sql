-- uses: player_profiles
SELECT age, value AS market_value_in_eur, count(*) AS player_count
FROM player_profiles WHERE age IS NOT NULL AND value IS NOT NULL GROUP BY age, value
