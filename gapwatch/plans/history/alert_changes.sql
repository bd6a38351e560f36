-- uses: checked_days
SELECT tbl_name, check_day, alert_status AS status, previous_status,
    CASE
        WHEN previous_status IS NULL THEN 'new'
        WHEN alert_status = previous_status THEN 'ongoing'
        WHEN alert_status <> previous_status THEN 'changed'
        WHEN failed IS NOT NULL THEN 'cleared'
        ELSE 'unchecked'
    END AS change
FROM checked_days
FULL JOIN (SELECT tbl_name, check_day + 1 AS check_day, status AS previous_status FROM alerts)
    USING (tbl_name, check_day)
WHERE coalesce(alert_status, previous_status) IS NOT NULL
    AND check_day BETWEEN '2023-12-02' AND '2024-03-25'
