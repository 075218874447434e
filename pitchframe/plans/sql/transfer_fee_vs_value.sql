WITH daily AS (
    SELECT player_id, date, max(market_value_in_eur) AS value FROM player_valuations
    WHERE market_value_in_eur IS NOT NULL AND date IS NOT NULL GROUP BY player_id, date)
SELECT t.player_id, transfer_date, from_club_id, to_club_id, fee AS transfer_fee,
       v.date AS valuation_date, v.value AS market_value, fee / nullif(v.value, 0) AS fee_ratio
FROM (SELECT DISTINCT *, if(isnan(transfer_fee), NULL, transfer_fee) AS fee FROM transfers
      WHERE player_id IS NOT NULL AND transfer_date IS NOT NULL) t
ASOF LEFT JOIN daily v ON v.player_id = t.player_id AND t.transfer_date >= v.date
