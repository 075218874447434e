-- uses: csv_records
WITH cells AS (
    SELECT file_id, record_no, generate_subscripts(header, 1) AS column_no,
           unnest(header) AS column_name, unnest(fields) AS cell
    FROM csv_records JOIN landed_files USING (file_id)
    WHERE ends_with(path, '.csv') AND len(fields) = len(header)),
known AS (
    SELECT *, CASE WHEN record_no > 0 AND cell NOT IN ('', 'N/A') THEN cell END AS v FROM cells)
SELECT file_id, column_no::INT AS column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
                THEN 'double'
            WHEN count(v) = count(instant(v)) AND bool_and(len(v) = 10) THEN 'date'
            WHEN count(v) = count(instant(v)) AND bool_and(regexp_full_match(v, '.{10}( .{8})?'))
                THEN 'timestamp'
            WHEN bool_and(v IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) - 1 - count(v) AS missing_count
FROM known GROUP BY ALL
