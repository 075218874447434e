-- Each player once, with null for missing labels and the age on the report day.
SELECT player_id, market_value_in_eur AS value, instant(date_of_birth) AS born,
       round_even((epoch_us(DATE '2025-04-01') - epoch_us(born)) / 31557600e6, 0)::BIGINT AS age,
       if(isnan(height_in_cm), NULL, height_in_cm) AS height,
       nullif(nullif(name, ''), 'N/A') AS name,
       nullif(nullif(current_club_name, ''), 'N/A') AS current_club_name,
       nullif(nullif(sub_position, ''), 'N/A') AS sub_position,
       nullif(nullif(country_of_citizenship, ''), 'N/A') AS country_of_citizenship
FROM (SELECT DISTINCT * FROM players)
