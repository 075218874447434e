-- Profiles with null for empty text and NaN, and prefixes on the columns that valuations have too.
SELECT player_id, nullif(COLUMNS(['first_name', 'last_name', 'name']), '') AS "\0", last_season,
       current_club_id AS stats_current_club_id,
       nullif(COLUMNS(['player_code', 'country_of_birth', 'city_of_birth', 'country_of_citizenship',
                       'date_of_birth', 'sub_position', 'position', 'foot']), '') AS "\0",
       if(isnan(height_in_cm), NULL, height_in_cm) AS height_in_cm,
       nullif(COLUMNS(['contract_expiration_date', 'agent_name', 'image_url', 'url',
                       'current_club_domestic_competition_id', 'current_club_name']), '') AS "\0",
       market_value_in_eur AS stats_market_value_in_eur, highest_market_value_in_eur
FROM players
