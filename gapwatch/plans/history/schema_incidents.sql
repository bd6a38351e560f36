-- uses: checked_days
SELECT schema_name, check_day, count(*) AS checked_tables, count(alert_status) AS alerted_tables,
    min(alert_status) AS status,
    list(tbl_name ORDER BY tbl_name) FILTER (alert_status IS NOT NULL) AS tables,
    min(alert_time) AS first_alert_time
FROM checked_days
GROUP BY schema_name, check_day
HAVING alerted_tables >= 3 AND 2 * alerted_tables >= checked_tables
