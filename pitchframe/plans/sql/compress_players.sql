-- uses: combine_player_tables
WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY
        date DESC NULLS LAST, transfer_date DESC NULLS LAST, market_value_in_eur DESC NULLS LAST,
        current_club_id DESC NULLS LAST, player_club_domestic_competition_id DESC NULLS LAST,
        transfer_season DESC NULLS LAST, from_club_id DESC NULLS LAST, to_club_id DESC NULLS LAST,
        from_club_name DESC NULLS LAST, to_club_name DESC NULLS LAST, transfer_fee DESC NULLS LAST,
        transfers_market_value_in_eur DESC NULLS LAST, player_name DESC NULLS LAST) AS place
    FROM combine_player_tables QUALIFY place <= 5),
histories AS (
    SELECT player_id,
           string_agg(coalesce(current_club_id::VARCHAR, 'N/A'), ', ' ORDER BY place)
               AS current_club_id_history,
           string_agg(coalesce(position, 'N/A'), ', ' ORDER BY place) AS position_history,
           string_agg(coalesce(floor(transfer_fee)::HUGEINT::VARCHAR, 'N/A'), ', ' ORDER BY place)
               AS transfer_fee_history
    FROM newest GROUP BY player_id)
SELECT * EXCLUDE (current_club_id, position, transfer_fee, place)
FROM newest JOIN histories USING (player_id) WHERE place = 1
