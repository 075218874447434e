WITH squads AS (
    SELECT current_club_id, year(date)::INT AS valuation_year, count(*) AS player_count,
           sum(market_value_in_eur)::BIGINT AS squad_value
    FROM (SELECT DISTINCT ON (player_id, year(date)) * FROM player_valuations
          WHERE COLUMNS(* EXCLUDE (player_club_domestic_competition_id)) IS NOT NULL
          ORDER BY date DESC, market_value_in_eur DESC, current_club_id DESC)
    GROUP BY ALL)
SELECT s.*, s.squad_value - b.squad_value AS value_change
FROM squads s LEFT JOIN squads b
    ON b.current_club_id = s.current_club_id AND b.valuation_year = s.valuation_year - 1
