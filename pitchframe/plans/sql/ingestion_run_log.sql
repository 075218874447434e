-- uses: judged_pulls
SELECT run_id, max(fetched_at) AS last_update,
       CASE WHEN bool_and(good) THEN 'success' ELSE 'incomplete' END AS status,
       coalesce(list(league_key ORDER BY league_key) FILTER (good), []) AS leagues_updated,
       coalesce(list(league_key ORDER BY league_key) FILTER (NOT good), []) AS leagues_failed
FROM (SELECT run_id, league_key, max(fetched_at) AS fetched_at, bool_or(good) AS good
      FROM judged_pulls GROUP BY run_id, league_key)
GROUP BY run_id
