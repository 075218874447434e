-- uses: player_profiles
SELECT (row_number() OVER (ORDER BY value DESC, player_id))::INT AS place,
       player_id, name, current_club_name, value AS market_value_in_eur
FROM player_profiles WHERE value IS NOT NULL QUALIFY place <= 10
