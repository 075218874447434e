SELECT DISTINCT ON (player_id) * FROM player_valuations WHERE player_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
