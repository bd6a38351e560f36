-- uses: list_records
SELECT tbl_name, listed_schedule, listed_cut
FROM list_records
WHERE tbl_name IS NOT NULL AND file_date = (SELECT max(file_date) FROM watch_list_lines)
