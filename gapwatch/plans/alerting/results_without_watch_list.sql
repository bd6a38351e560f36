-- uses: checks, history_days, schedule_values
WITH newest AS (
    SELECT * FROM checks WHERE failing
    QUALIFY row_number() OVER (
        PARTITION BY tbl_name, check_day
        ORDER BY check_time DESC, status, note NULLS FIRST, own_schedule NULLS FIRST
    ) = 1
), alerted AS (
    SELECT check_day, min(status) AS worst,
        list(tbl_name ORDER BY tbl_name) FILTER (status = 'NO_DATA') AS no_data,
        list(tbl_name ORDER BY tbl_name) FILTER (status = 'ERROR_DATA') AS error_data
    FROM newest LEFT JOIN schedule_values s ON s.schedule = own_schedule
    WHERE status IN ('NO_DATA', 'ERROR_DATA') AND NOT covers(s, check_time - INTERVAL 1 DAY)
    GROUP BY check_day
)
SELECT check_day, has_checks,
    CASE WHEN has_checks THEN coalesce(worst, 'OK') ELSE 'NO_DATA' END AS status,
    coalesce(no_data, []) AS no_data_tables, coalesce(error_data, []) AS error_data_tables
FROM (SELECT *, check_day IN (SELECT check_day FROM checks) AS has_checks FROM history_days)
LEFT JOIN alerted USING (check_day)
