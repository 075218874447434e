-- The entry of each match that was loaded last.
-- uses: usable_matches
SELECT * FROM usable_matches
QUALIFY row_number() OVER (
    PARTITION BY match_date, home, away ORDER BY loaded_at DESC, match_id DESC) = 1
