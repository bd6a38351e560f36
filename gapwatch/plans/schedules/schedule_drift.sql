-- uses: checks, list_rows, schedule_values
SELECT tbl_name, listed_schedule, own_schedule, count(*) AS checks,
    min(check_time) AS first_check_time, max(check_time) AS last_check_time,
    coalesce(
        l.minutes = o.minutes AND l.hours = o.hours AND l.days = o.days AND l.months = o.months
            AND l.weekdays = o.weekdays,
        false
    ) AS same_values
FROM checks JOIN (SELECT DISTINCT * FROM list_rows) USING (tbl_name)
LEFT JOIN schedule_values l ON l.schedule = listed_schedule
LEFT JOIN schedule_values o ON o.schedule = own_schedule
WHERE listed_schedule <> own_schedule
GROUP BY ALL
