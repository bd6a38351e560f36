-- uses: watched, alerts
-- One row per watched table and day with a check.
SELECT d.*, alert_status, alerts.check_time AS alert_time
FROM (SELECT schema_name, tbl_name, check_day, bool_or(failing) AS failed FROM watched GROUP BY ALL) d
LEFT JOIN alerts USING (tbl_name, check_day)
