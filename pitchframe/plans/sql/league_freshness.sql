-- uses: judged_pulls
SELECT league_id, last_update, floor(age / 24)::INT AS days_since,
       (floor(age) - 24 * floor(age / 24))::INT AS hours_since
FROM (SELECT league_id, max(fetched_at) FILTER (good) AS last_update,
             (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(last_update)) / 3600e6 AS age
      FROM judged_pulls GROUP BY league_id)
