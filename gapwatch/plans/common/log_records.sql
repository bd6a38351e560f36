-- uses: csv_lines
SELECT file_name, file_date, line_no, line, len(fields) AS field_count,
    nullif(fields[1], '') AS tbl_name,
    nullif(fields[2], '') AS status,
    CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND fields[3] >= '0001'
        THEN try_cast(fields[3] AS TIMESTAMP)
    END AS check_time,
    nullif(fields[4], '') AS note,
    nullif(array_to_string(fields[5:], ','), '') AS own_schedule,
    nullif(fields[5], '') AS own_cut
FROM csv_lines
WHERE kind = 'log'
