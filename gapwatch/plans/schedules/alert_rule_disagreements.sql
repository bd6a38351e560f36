-- uses: alerts
WITH closing AS (
    SELECT tbl_name, check_day, check_time AS last_check_time, bool_or(failing) AS still_failing,
        bool_or(failing AND NOT covers(s, check_time)) AS required
    FROM (
        SELECT * FROM pairs
        QUALIFY check_time = max(check_time) OVER (PARTITION BY tbl_name, check_day)
    ) LEFT JOIN schedule_values s ON s.schedule = listed_schedule
    GROUP BY ALL
)
SELECT tbl_name, check_day, CASE WHEN required THEN 'requirement' ELSE 'job' END AS fired,
    last_check_time, still_failing
FROM closing LEFT JOIN alerts USING (tbl_name, check_day)
WHERE required <> (alert_status IS NOT NULL)
