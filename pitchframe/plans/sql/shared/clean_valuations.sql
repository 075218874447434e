-- Valuations with null for empty text.
SELECT * REPLACE (
    nullif(player_club_domestic_competition_id, '') AS player_club_domestic_competition_id)
FROM player_valuations WHERE player_id IS NOT NULL
