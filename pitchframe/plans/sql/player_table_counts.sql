-- uses: combine_player_tables
SELECT 'player_valuations' AS table_name, count(*) AS row_count, 5 AS column_count
FROM player_valuations
UNION ALL SELECT 'players', count(*), 23 FROM players
UNION ALL SELECT 'transfers', count(*), 10 FROM transfers
UNION ALL SELECT 'combined', count(*), 36 FROM combine_player_tables
