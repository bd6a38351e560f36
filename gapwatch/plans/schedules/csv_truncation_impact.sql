-- uses: delivered, newest_list, schedule_values
WITH readings AS (
    SELECT *, unnest(['full', 'cut']) AS reading,
        unnest([coalesce(listed_schedule, own_schedule), coalesce(listed_cut, own_cut)]) AS schedule
    FROM delivered JOIN newest_list USING (tbl_name)
    WHERE failing
), judged AS (
    SELECT reading, tbl_name, check_day, schedule,
        CASE WHEN status IN ('NO_DATA', 'ERROR_DATA') AND NOT covers(s, check_time - INTERVAL 1 DAY)
            THEN status END AS alert_status
    FROM readings LEFT JOIN schedule_values s USING (schedule)
    QUALIFY row_number() OVER (
        PARTITION BY reading, tbl_name, check_day
        ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
    ) = 1
)
SELECT tbl_name, check_day, f.alert_status AS full_status, c.alert_status AS cut_status,
    f.schedule AS full_schedule, c.schedule AS cut_schedule
FROM judged f JOIN judged c USING (tbl_name, check_day)
WHERE f.reading = 'full' AND c.reading = 'cut' AND f.alert_status IS DISTINCT FROM c.alert_status
