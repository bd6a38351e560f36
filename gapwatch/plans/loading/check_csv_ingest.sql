-- uses: log_records
SELECT file_name, line_no, tbl_name, status, check_time, note,
    own_schedule AS data_non_exists_time, field_count > 5 AS repaired
FROM log_records
WHERE field_count IS NOT NULL
