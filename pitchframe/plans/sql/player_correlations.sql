-- uses: player_profiles, recent_fees
WITH figures AS (
    SELECT player_id,
           unnest(['age', 'height_in_cm', 'market_value_in_eur', 'max_transfer_fee']) AS measure,
           unnest([age, height, value, max_transfer_fee]::DOUBLE[]) AS figure
    FROM player_profiles LEFT JOIN recent_fees USING (player_id)),
measures AS (
    SELECT unnest(['age', 'height_in_cm', 'market_value_in_eur', 'max_transfer_fee']) AS measure),
observed AS (
    SELECT x.measure AS variable_x, y.measure AS variable_y, count(*) AS n,
           CASE WHEN count(DISTINCT x.figure) > 1 AND count(DISTINCT y.figure) > 1
                THEN corr(x.figure, y.figure) END AS correlation
    FROM figures x JOIN figures y USING (player_id)
    WHERE x.figure IS NOT NULL AND y.figure IS NOT NULL GROUP BY ALL)
SELECT variable_x, variable_y, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT measure AS variable_x, unnest((SELECT list(measure) FROM measures)) AS variable_y
      FROM measures)
LEFT JOIN observed USING (variable_x, variable_y)
