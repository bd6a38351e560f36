-- uses: export_rows, schedule_values
SELECT tbl_name, status, check_time, data_non_exists_time AS schedule,
    CASE WHEN covers(s, check_time) THEN 'MATCH' ELSE 'UNMATCH' END AS same_day_verdict,
    CASE WHEN covers(s, check_time - INTERVAL 1 DAY) THEN 'MATCH' ELSE 'UNMATCH' END
        AS prior_day_verdict
FROM export_rows LEFT JOIN schedule_values s ON s.schedule = data_non_exists_time
WHERE status <> 'HAS_DATA' AND tbl_name IS NOT NULL AND check_time IS NOT NULL
