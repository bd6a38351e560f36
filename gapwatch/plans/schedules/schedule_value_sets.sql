-- uses: schedule_values
SELECT schedule, CAST(len(fields) AS INT) AS field_count, minutes, hours, days, months, weekdays
FROM schedule_texts LEFT JOIN schedule_values USING (schedule)
WHERE schedule IN (
    SELECT data_non_exists_time FROM check_log UNION SELECT data_non_exists_time FROM watched_tables
)
