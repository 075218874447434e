-- Both sides of the entry of each match that was loaded last.
-- uses: match_sides, current_matches
SELECT * FROM match_sides SEMI JOIN current_matches USING (match_id)
