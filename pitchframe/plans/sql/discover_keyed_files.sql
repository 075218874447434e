-- uses: csv_records
SELECT file_id, path, coalesce(max(len(header)), 0)::INT AS column_count,
       count(*) FILTER (record_no > 0) AS record_count,
       coalesce(bool_or(list_contains(header, 'player_id')), false) AS has_key,
       CASE WHEN has_key THEN count(DISTINCT TRY_CAST(player AS BIGINT)) FILTER (
           len(fields) = len(header) AND regexp_full_match(player, '-?[0-9]{1,18}'))
       END AS player_count
FROM landed_files
LEFT JOIN (SELECT *, fields[list_position(header, 'player_id')] AS player FROM csv_records)
    USING (file_id)
WHERE ends_with(path, '.csv') GROUP BY file_id, path
