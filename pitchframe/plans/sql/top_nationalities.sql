-- uses: player_profiles
SELECT (row_number() OVER (ORDER BY count(*) DESC, country_of_citizenship))::INT AS place,
       country_of_citizenship, count(*) AS player_count
FROM player_profiles WHERE country_of_citizenship IS NOT NULL
GROUP BY country_of_citizenship QUALIFY place <= 10
