-- uses: log_records
SELECT *, CAST(check_time AS DATE) AS check_day, coalesce(status <> 'HAS_DATA', false) AS failing
FROM log_records
WHERE tbl_name IS NOT NULL AND check_time IS NOT NULL
