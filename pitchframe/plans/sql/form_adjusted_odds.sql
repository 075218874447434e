-- uses: fixture_factors
SELECT fixture_id, coalesce(0.1 * gh - 0.1 * ga, 0) AS shift,
       0.7 * (raw_home + shift) + 0.3 * 0.45 AS home_win, 0.7 * raw_draw + 0.3 * 0.25 AS draw,
       0.7 * (raw_away - shift) + 0.3 * 0.30 AS away_win
FROM fixture_factors
