-- uses: export_rows, list_rows
SELECT tbl_name, status, check_time, note, data_non_exists_time,
    tbl_name IN (SELECT tbl_name FROM list_rows) AS watched,
    exported_name IN (SELECT tbl_name FROM list_rows) AS watched_untrimmed
FROM export_rows
WHERE tbl_name <> '' AND check_time IS NOT NULL
