SELECT full_tbl_schema_name AS tbl_name, data_non_exists_time AS listed_schedule
FROM watched_tables
WHERE full_tbl_schema_name IS NOT NULL
