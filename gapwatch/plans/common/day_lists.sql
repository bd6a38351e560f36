-- uses: checked_days
SELECT check_day, bool_or(failed) AS failed, coalesce(min(alert_status), 'OK') AS status,
    coalesce(list(tbl_name ORDER BY tbl_name) FILTER (alert_status = 'NO_DATA'), [])
        AS no_data_tables,
    coalesce(list(tbl_name ORDER BY tbl_name) FILTER (alert_status = 'ERROR_DATA'), [])
        AS error_data_tables
FROM checked_days
GROUP BY check_day
