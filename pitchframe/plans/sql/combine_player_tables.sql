-- uses: clean_valuations, clean_players, clean_transfers
SELECT *
FROM clean_valuations JOIN clean_players USING (player_id) JOIN clean_transfers USING (player_id)
