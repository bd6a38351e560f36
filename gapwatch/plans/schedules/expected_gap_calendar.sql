-- uses: list_rows, schedule_values
WITH entries AS (
    SELECT tbl_name, list(DISTINCT listed_schedule ORDER BY listed_schedule) AS schedules
    FROM list_rows
    GROUP BY tbl_name
), covered AS (
    SELECT schedules, CAST(moment AS DATE) AS data_day,
        CAST(count(DISTINCT moment) AS INT) AS covered_minutes
    FROM (SELECT DISTINCT schedules, unnest(schedules) AS schedule FROM entries)
    JOIN schedule_values s USING (schedule),
        range(TIMESTAMP '2024-03-26', TIMESTAMP '2024-05-01', INTERVAL 1 MINUTE) every_minute(moment)
    WHERE covers(s, moment)
    GROUP BY ALL
)
SELECT tbl_name, data_day, data_day + 1 AS check_day, covered_minutes,
    covered_minutes = 1440 AS whole_day
FROM entries JOIN covered USING (schedules)
