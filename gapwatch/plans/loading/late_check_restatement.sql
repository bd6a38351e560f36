-- uses: alerts, delivered
WITH newest AS (
    SELECT *, coalesce(listed_schedule, own_schedule) AS schedule
    FROM (SELECT * FROM checks UNION ALL BY NAME SELECT * FROM delivered)
    JOIN list_rows USING (tbl_name)
    WHERE failing
    QUALIFY row_number() OVER (
        PARTITION BY tbl_name, check_day
        ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
    ) = 1
), afterwards AS (
    SELECT tbl_name, check_day, status AS new_status
    FROM newest LEFT JOIN schedule_values s USING (schedule)
    WHERE status IN ('NO_DATA', 'ERROR_DATA') AND NOT covers(s, check_time - INTERVAL 1 DAY)
)
SELECT tbl_name, check_day, old_status, new_status,
    CASE WHEN old_status IS NULL THEN 'raised' WHEN new_status IS NULL THEN 'withdrawn'
        ELSE 'changed' END AS change
FROM (SELECT tbl_name, check_day, status AS old_status FROM alerts)
FULL JOIN afterwards USING (tbl_name, check_day)
WHERE old_status IS DISTINCT FROM new_status AND check_day BETWEEN '2023-12-01' AND '2024-03-25'
