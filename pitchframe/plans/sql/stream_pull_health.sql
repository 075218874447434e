-- uses: judged_pulls
SELECT fetched_at::DATE AS fetch_day, count(*) AS pull_count, count(*) FILTER (good) AS good_count,
       count(*) FILTER (status_code <> 200) AS refused_count,
       pull_count - good_count - refused_count AS unusable_count
FROM judged_pulls GROUP BY fetch_day
