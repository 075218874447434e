-- uses: csv_records
WITH texts AS (
    SELECT file_id, record_no, len(fields) = len(header) AS well_shaped,
           [nullif(nullif(fields[list_position(header, title)], ''), 'N/A') FOR title IN [
               'player_id', 'date', 'market_value_in_eur', 'current_club_id',
               'player_club_domestic_competition_id']] AS cells, cells[2] AS day_text
    FROM csv_records JOIN landed_files USING (file_id)
    WHERE record_no > 0 AND string_split(path, '/')[-1] = 'player_valuations.csv'),
judged AS (
    SELECT file_id, record_no,
           CASE WHEN NOT well_shaped THEN 'bad_shape'
                WHEN list_bool_or([NOT regexp_full_match(cells[i], '-?[0-9]{1,18}')
                                   FOR i IN [1, 3, 4]])
                     OR len(day_text) <> 10
                     OR (day_text IS NOT NULL AND instant(day_text) IS NULL) THEN 'bad_value'
                WHEN cells[1] IS NULL OR day_text IS NULL THEN 'no_key'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN cells END AS kept
    FROM texts)
SELECT file_id, record_no, status, kept[1]::BIGINT AS player_id, kept[2]::DATE AS date,
       kept[3]::BIGINT AS market_value_in_eur, kept[4]::BIGINT AS current_club_id,
       kept[5] AS player_club_domestic_competition_id
FROM judged
