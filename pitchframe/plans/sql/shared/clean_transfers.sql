-- Transfers with null for empty text and NaN, and a prefix on the column that valuations have too.
SELECT player_id, transfer_date, nullif(transfer_season, '') AS transfer_season,
       from_club_id, to_club_id, nullif(from_club_name, '') AS from_club_name,
       nullif(to_club_name, '') AS to_club_name,
       if(isnan(transfer_fee), NULL, transfer_fee) AS transfer_fee,
       if(isnan(market_value_in_eur), NULL, market_value_in_eur) AS transfers_market_value_in_eur,
       nullif(player_name, '') AS player_name
FROM transfers WHERE player_id IS NOT NULL
