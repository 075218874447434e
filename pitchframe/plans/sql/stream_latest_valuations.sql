-- uses: read_valuation_files
SELECT player_id, date, market_value_in_eur, current_club_id, file_id
FROM (
    SELECT * FROM player_valuations WHERE player_id IS NOT NULL AND date IS NOT NULL
    UNION ALL BY NAME
    SELECT r.*, landed_at FROM read_valuation_files r JOIN landed_files USING (file_id)
    WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY
    date DESC, landed_at DESC NULLS LAST, file_id DESC, record_no DESC,
    market_value_in_eur DESC NULLS LAST, current_club_id DESC NULLS LAST) = 1
