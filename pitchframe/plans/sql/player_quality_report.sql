WITH figures AS (
    SELECT 'players' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS "\0" FROM players
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'player_valuations', * FROM (UNPIVOT (
        SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS "\0" FROM player_valuations
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'transfers', * FROM (UNPIVOT (
        SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS "\0" FROM transfers
    ) ON COLUMNS(*)))
SELECT table_name, name AS column_name, value[1] - value[2] AS missing_count,
       round_even(10000 * missing_count / value[1], 0) / 100 AS missing_percent
FROM figures WHERE missing_count > 0
