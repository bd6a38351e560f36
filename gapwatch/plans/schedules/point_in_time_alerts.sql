-- uses: checks, list_records, schedule_values
WITH dated AS (
    SELECT *
    FROM checks
    ASOF JOIN (SELECT DISTINCT file_date AS list_date FROM watch_list_lines) ON check_day >= list_date
), newest AS (
    SELECT dated.*, coalesce(listed_schedule, own_schedule) AS schedule
    FROM dated JOIN list_records r ON r.tbl_name = dated.tbl_name AND r.file_date = list_date
    WHERE failing
    QUALIFY row_number() OVER (
        PARTITION BY dated.tbl_name, check_day
        ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
    ) = 1
)
SELECT tbl_name, check_day, status, check_time, schedule, list_date
FROM newest LEFT JOIN schedule_values s USING (schedule)
WHERE status IN ('NO_DATA', 'ERROR_DATA') AND NOT covers(s, check_time - INTERVAL 1 DAY)
