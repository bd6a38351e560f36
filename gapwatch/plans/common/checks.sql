-- uses: timed_log
SELECT tbl_name, split_part(tbl_name, '.', 1) AS schema_name, status, check_time, check_day, note,
    data_non_exists_time AS own_schedule, coalesce(status <> 'HAS_DATA', false) AS failing
FROM timed_log
WHERE tbl_name IS NOT NULL AND check_time IS NOT NULL
