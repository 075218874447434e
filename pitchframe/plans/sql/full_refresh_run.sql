-- uses: standings_refresh, consolidate_players, usable_matches
SELECT 'ingestion' AS stage, count(*) AS row_count, 11 AS column_count FROM standings_refresh
UNION ALL SELECT 'cleaning', count(*), 36 FROM consolidate_players
UNION ALL SELECT 'features', count(*), 23 FROM usable_matches
