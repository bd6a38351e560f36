-- uses: list_records
SELECT file_name, line_no, file_date, tbl_name AS full_tbl_schema_name,
    listed_schedule AS data_non_exists_time, listed_cut AS cut_schedule, field_count > 2 AS repaired
FROM list_records
