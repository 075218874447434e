-- uses: recent_fees
WITH valued AS (
    SELECT player_id, list([market_value_in_eur, current_club_id] ORDER BY date DESC NULLS LAST,
        market_value_in_eur DESC NULLS LAST, current_club_id DESC NULLS LAST)[:5] AS newest
    FROM (SELECT DISTINCT * FROM player_valuations) WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT player_id,
       array_to_string([coalesce(v[1]::VARCHAR, 'N/A') FOR v IN newest], ', ')
           AS market_value_history,
       array_to_string([coalesce(v[2]::VARCHAR, 'N/A') FOR v IN newest], ', ')
           AS current_club_id_history,
       array_to_string([coalesce(floor(fee)::HUGEINT::VARCHAR, 'N/A') FOR fee IN fees], ', ')
           AS transfer_fee_history
FROM valued FULL JOIN recent_fees USING (player_id)
