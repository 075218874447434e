-- uses: player_profiles, recent_fees
SELECT (row_number() OVER (ORDER BY max_transfer_fee DESC, player_id))::INT AS place,
       player_id, name, max_transfer_fee
FROM player_profiles JOIN recent_fees USING (player_id)
WHERE name IS NOT NULL AND max_transfer_fee IS NOT NULL QUALIFY place <= 10
