-- The fees of each player's five newest transfers, and the largest if all are known.
SELECT player_id, list(fee ORDER BY transfer_date DESC NULLS LAST, fee DESC NULLS LAST)[:5] AS fees,
       CASE WHEN list_count(fees) = len(fees) THEN list_max(fees) END AS max_transfer_fee
FROM (SELECT DISTINCT *, if(isnan(transfer_fee), NULL, transfer_fee) AS fee FROM transfers)
WHERE player_id IS NOT NULL GROUP BY player_id
