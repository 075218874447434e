-- uses: csv_records
WITH sound AS (
    SELECT *, regexp_extract(path, '([^/]*)\.csv$', 1) AS table_name,
           fields[list_position(header, 'player_id')] AS id_text
    FROM csv_records JOIN landed_files USING (file_id)
    WHERE ends_with(path, '.csv') AND record_no > 0 AND len(fields) = len(header)
      AND regexp_full_match(id_text, '-?[0-9]{1,18}')),
latest AS (
    SELECT *, id_text::BIGINT AS player_id FROM sound
    QUALIFY row_number() OVER (PARTITION BY table_name, player_id
                               ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1)
SELECT player_id, table_name, column_name, nullif(field, '') AS value, file_id
FROM (SELECT *, unnest(header) AS column_name, unnest(fields) AS field FROM latest)
WHERE column_name <> 'player_id'
