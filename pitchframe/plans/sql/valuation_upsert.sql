-- uses: read_valuation_files
WITH candidates AS (
    SELECT * FROM player_valuations WHERE player_id IS NOT NULL AND date IS NOT NULL
    UNION ALL BY NAME
    SELECT r.*, landed_at FROM read_valuation_files r JOIN landed_files USING (file_id)
    WHERE status = 'ok')
SELECT player_id, date, market_value_in_eur, current_club_id, player_club_domestic_competition_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bool_or(file_id IS NULL) OVER (PARTITION BY player_id, date) THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY player_id, date ORDER BY
    landed_at DESC NULLS LAST, file_id DESC, record_no DESC, market_value_in_eur DESC NULLS LAST,
    current_club_id DESC NULLS LAST, player_club_domestic_competition_id DESC NULLS LAST) = 1
