-- uses: checks, watched, alerts
WITH days AS (
    SELECT tbl_name, check_day, (dayofweek(check_day - 1) + 1) % 7 AS weekday,
        count(*) FILTER (status = 'HAS_DATA') > 0 AS had_data,
        count(*) FILTER (status IN ('HAS_DATA', 'NO_DATA')) > 0 AS observed
    FROM checks
    GROUP BY tbl_name, check_day
), suggestions AS (
    SELECT tbl_name, list(weekday ORDER BY weekday) AS gaps
    FROM (
        SELECT tbl_name, weekday
        FROM days
        WHERE observed AND check_day BETWEEN '2023-12-01' AND '2024-02-29'
        GROUP BY ALL
        HAVING count(*) >= 4 AND 5 * count(*) FILTER (NOT had_data) >= 4 * count(*)
    )
    GROUP BY tbl_name
    HAVING count(*) < 7
), tried AS (
    SELECT tbl_name, '* * * * ' || array_to_string(gaps, ',') AS suggested_schedule,
        weekday IN gaps AS in_gap, had_data, alert_status
    FROM days
    JOIN suggestions USING (tbl_name)
    LEFT JOIN alerts USING (tbl_name, check_day)
    WHERE check_day BETWEEN '2024-03-01' AND '2024-03-25'
        AND tbl_name IN (SELECT tbl_name FROM watched)
)
SELECT tbl_name, suggested_schedule,
    count(*) FILTER (in_gap) AS gap_days,
    count(*) FILTER (in_gap AND had_data) AS days_with_data,
    count(alert_status) AS alerts,
    count(alert_status) FILTER (in_gap) AS silenced,
    count(*) FILTER (in_gap AND alert_status = 'ERROR_DATA') AS silenced_errors
FROM tried
GROUP BY ALL
