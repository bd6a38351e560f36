-- uses: csv_lines
SELECT file_name, file_date, line_no, len(fields) AS field_count,
    nullif(fields[1], '') AS tbl_name,
    nullif(array_to_string(fields[2:], ','), '') AS listed_schedule,
    nullif(fields[2], '') AS listed_cut
FROM csv_lines
WHERE kind = 'list' AND fields IS NOT NULL
