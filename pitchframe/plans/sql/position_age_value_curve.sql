-- uses: player_profiles
WITH aged AS (
    SELECT sub_position, max(market_value_in_eur) AS worth,
           round_even((epoch_us(date::TIMESTAMP) - epoch_us(born)) / 31557600e6, 0)::BIGINT AS age
    FROM player_valuations JOIN player_profiles USING (player_id)
    GROUP BY player_id, date, sub_position, born)
SELECT sub_position, age, count(*) AS valuation_count, avg(worth) AS mean_value,
       median(worth) AS median_value,
       row_number() OVER (PARTITION BY sub_position ORDER BY median(worth) DESC, age) = 1 AS is_peak
FROM aged WHERE COLUMNS(*) IS NOT NULL GROUP BY sub_position, age
