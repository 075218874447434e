SELECT club_id, transfer_season, count(*) FILTER (buys) AS arrivals,
       count(*) FILTER (NOT buys) AS departures, coalesce(sum(fee) FILTER (buys), 0) AS spent,
       coalesce(sum(fee) FILTER (NOT buys), 0) AS received, spent - received AS net_spend
FROM (SELECT transfer_season, if(isnan(transfer_fee), NULL, transfer_fee) AS fee,
             unnest([to_club_id, from_club_id]) AS club_id, unnest([true, false]) AS buys
      FROM (SELECT DISTINCT * FROM transfers))
WHERE club_id IS NOT NULL AND transfer_season IS NOT NULL GROUP BY club_id, transfer_season
