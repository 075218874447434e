-- uses: historical_match_odds
SELECT forecast AS outcome, floor(round(10 * probability, 8))::INT AS bin_no,
       count(*) AS forecast_count, avg(probability) AS mean_probability,
       avg((forecast = happened)::INT) AS observed_rate
FROM (SELECT outcome AS happened, unnest(['win', 'draw', 'loss']) AS forecast,
             unnest([home_win, draw, away_win]) AS probability
      FROM historical_match_odds)
GROUP BY ALL
