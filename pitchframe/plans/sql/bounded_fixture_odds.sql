-- uses: fixture_factors
SELECT fixture_id, h / (h + d + a) AS home_win, d / (h + d + a) AS draw, a / (h + d + a) AS away_win
FROM (SELECT fixture_id,
             least(greatest(raw_home * (1.1 + coalesce(gh, 0.5)) / 2, 0.2), 0.6) AS h,
             least(greatest(raw_away * (1 + coalesce(ga, 0.5)) / 2, 0.15), 0.5) AS a,
             least(greatest(1 - h - a, 0.2), 0.4) AS d
      FROM fixture_factors)
