-- Of a player's rows in a table, the greatest in column order is kept.
-- uses: clean_valuations, clean_players, clean_transfers
SELECT *
FROM (SELECT DISTINCT ON (player_id) * FROM clean_valuations ORDER BY ALL DESC NULLS LAST)
FULL JOIN (SELECT DISTINCT * FROM clean_players) USING (player_id)
FULL JOIN (SELECT DISTINCT ON (player_id) * FROM clean_transfers ORDER BY ALL DESC NULLS LAST)
    USING (player_id)
