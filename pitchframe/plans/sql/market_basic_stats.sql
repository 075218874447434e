-- uses: player_profiles
SELECT count(*) AS total_players, count(DISTINCT current_club_name) AS unique_clubs,
       avg(value) AS avg_market_value, max(value) AS max_market_value
FROM player_profiles
