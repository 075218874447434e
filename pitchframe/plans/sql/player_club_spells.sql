WITH daily AS (
    SELECT DISTINCT ON (player_id, date) * FROM player_valuations
    WHERE player_id IS NOT NULL AND date IS NOT NULL AND current_club_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date)
              - row_number() OVER (PARTITION BY player_id, current_club_id ORDER BY date) AS run
    FROM daily)
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY min(date)))::INT AS spell_no,
       current_club_id, min(date) AS first_date, max(date) AS last_date,
       first(market_value_in_eur ORDER BY date) AS first_value,
       last(market_value_in_eur ORDER BY date) AS last_value, count(*) AS valuation_count
FROM runs GROUP BY player_id, current_club_id, run
