-- uses: log_records
WITH files AS (
    SELECT file_name, file_date, count(line) AS data_lines,
        count(line) - count(field_count) AS broken_lines,
        count(*) FILTER (field_count > 5) AS repaired_lines,
        count(tbl_name) FILTER (check_time IS NOT NULL) AS checks,
        count(tbl_name) FILTER (check_time < file_date) AS late_checks,
        string_agg(line_no || ' ' || line, e'\n' ORDER BY line_no) AS content
    FROM (SELECT DISTINCT file_name, file_date FROM check_log_lines)
    LEFT JOIN log_records USING (file_name, file_date)
    GROUP BY file_name, file_date
)
SELECT * EXCLUDE (content),
    CASE WHEN content IS NOT NULL THEN nullif(
        first(file_name) OVER (PARTITION BY content ORDER BY file_date, file_name), file_name
    ) END AS copy_of
FROM files
