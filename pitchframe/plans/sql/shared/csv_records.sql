-- The records of every landed file as lists of fields; the header is record 0.
WITH pieces AS (
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
            '("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS found
        FROM landed_files)),
cells AS (
    SELECT file_id, place, regexp_replace(piece, '(,|\r?\n)$', '') AS cell,
           count(*) FILTER (NOT ends_with(piece, ',')) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM pieces),
records AS (
    SELECT file_id, line, list(CASE WHEN regexp_full_match(cell, '"(?:[^"]|"")*"')
        THEN replace(cell[2:-2], '""', '"') ELSE cell END ORDER BY place) AS fields
    FROM cells GROUP BY file_id, line HAVING count(*) > 1 OR max(cell) <> '')
SELECT file_id, fields, (row_number() OVER in_file - 1)::INT AS record_no,
       first(fields) OVER in_file AS header
FROM records WINDOW in_file AS (PARTITION BY file_id ORDER BY line)
