-- uses: player_report_base
WITH listed AS (
    SELECT player_id, market_value_in_eur AS value, age, max_transfer_fee AS fee,
           nullif(name, 'N/A') AS name, nullif(current_club_name, 'N/A') AS club,
           nullif(sub_position, 'N/A') AS sub_position
    FROM compress_players JOIN player_report_base USING (player_id))
SELECT 'basic' AS report, 'all' AS item,
       unnest(['total_players', 'unique_clubs', 'mean', 'max']) AS metric,
       unnest([count(*), count(DISTINCT club), avg(value), max(value)]::DOUBLE[]) AS figure
FROM listed
UNION ALL
SELECT 'position', sub_position, unnest(['mean', 'median', 'count']),
       unnest([round_even(100 * sum(value) / count(value), 0) / 100, median(value), count(value)])
FROM listed WHERE sub_position IS NOT NULL GROUP BY sub_position
UNION ALL
SELECT 'age', age::VARCHAR, 'mean', avg(value) FROM listed WHERE age IS NOT NULL GROUP BY age
UNION ALL
SELECT 'club', club, unnest(['count', 'mean', 'sum']), unnest([
    count(value), round_even(100 * sum(value) / count(value), 0) / 100, coalesce(sum(value), 0)])
FROM listed WHERE club IS NOT NULL GROUP BY club
UNION ALL
(SELECT 'top_value', player_id::VARCHAR, 'value', value FROM listed WHERE value IS NOT NULL
 ORDER BY value DESC, player_id LIMIT 10)
UNION ALL
(SELECT 'top_fee', player_id::VARCHAR, 'fee', fee FROM listed
 WHERE fee IS NOT NULL AND name IS NOT NULL ORDER BY fee DESC, player_id LIMIT 10)
