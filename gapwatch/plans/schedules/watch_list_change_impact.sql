-- uses: alerts, newest_list
WITH newest AS (
    SELECT *, coalesce(listed_schedule, own_schedule) AS schedule
    FROM checks JOIN newest_list USING (tbl_name)
    WHERE failing
    QUALIFY row_number() OVER (
        PARTITION BY tbl_name, check_day
        ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
    ) = 1
), proposed AS (
    SELECT tbl_name, check_day, status AS new_status
    FROM newest LEFT JOIN schedule_values s USING (schedule)
    WHERE status IN ('NO_DATA', 'ERROR_DATA') AND NOT covers(s, check_time - INTERVAL 1 DAY)
)
SELECT tbl_name, count(alert_status) AS alerts_current, count(new_status) AS alerts_proposed,
    count(*) FILTER (new_status IS NULL) AS days_silenced,
    count(*) FILTER (alert_status IS NULL) AS days_added
FROM alerts FULL JOIN proposed USING (tbl_name, check_day)
GROUP BY tbl_name
HAVING days_silenced + days_added > 0
