-- uses: historical_match_odds
SELECT league_id, season, count(*) AS match_count, avg((pick = outcome)::INT) AS accuracy,
       avg((home_win - won) ** 2 + (draw - drew) ** 2 + (away_win - lost) ** 2) AS brier,
       avg((0.45 - won) ** 2 + (0.25 - drew) ** 2 + (0.30 - lost) ** 2) AS default_brier,
       count(*) FILTER (round(draw, 9) < 0) AS negative_draws
FROM historical_match_odds
JOIN (SELECT *, (hg > ag)::INT AS won, (hg = ag)::INT AS drew, (hg < ag)::INT AS lost
      FROM usable_matches) USING (match_id)
GROUP BY league_id, season
