-- uses: checks, list_rows, schedule_values
WITH reported AS (
    SELECT DISTINCT tbl_name
    FROM (SELECT * FROM checks QUALIFY check_time = max(check_time) OVER (PARTITION BY tbl_name))
    JOIN list_rows USING (tbl_name)
    LEFT JOIN schedule_values s ON s.schedule = listed_schedule
    WHERE failing AND check_day >= '2024-03-25' AND NOT covers(s, check_time)
), summary AS (
    SELECT string_agg(tbl_name, e'\n' ORDER BY tbl_name) AS body,
        CASE
            WHEN (SELECT count(*) FROM timed_log WHERE check_day >= '2024-03-25') = 0
                THEN 'no_checks'
            WHEN count(*) > 0 THEN 'alert'
            ELSE 'complete'
        END AS outcome
    FROM reported
)
SELECT DATE '2024-03-25' AS check_day, outcome,
    CASE outcome
        WHEN 'no_checks' THEN 'Chưa có dữ liệu kiểm tra table trong ngày 2024-03-25'
        WHEN 'alert' THEN '[DWH_ALERT] Thiếu dữ liệu trong ngày 2024-03-25'
        ELSE 'Dữ liệu trong ngày đã đủ - 2024-03-25'
    END AS subject,
    body
FROM summary
