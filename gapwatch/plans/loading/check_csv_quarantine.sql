-- uses: log_records
SELECT file_name, line_no, line,
    CASE
        WHEN field_count IS NULL THEN 'broken'
        WHEN field_count < 5 THEN 'too_few_fields'
        WHEN field_count > 5 THEN 'too_many_fields'
        WHEN tbl_name IS NULL THEN 'no_name'
        WHEN check_time IS NULL THEN 'bad_time'
    END AS reason,
    CAST(field_count AS INT) AS field_count
FROM log_records
WHERE reason IS NOT NULL
