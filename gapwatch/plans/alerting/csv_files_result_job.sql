-- uses: delivered, newest_list, schedule_values
WITH on_time AS (
    SELECT *, coalesce(listed_schedule, own_schedule) AS schedule
    FROM delivered JOIN newest_list USING (tbl_name)
    WHERE check_day = file_date
), newest AS (
    SELECT * FROM on_time WHERE failing
    QUALIFY row_number() OVER (
        PARTITION BY tbl_name, check_day
        ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
    ) = 1
), alerted AS (
    SELECT check_day, min(status) AS worst,
        list(tbl_name ORDER BY tbl_name) FILTER (status = 'NO_DATA') AS no_data,
        list(tbl_name ORDER BY tbl_name) FILTER (status = 'ERROR_DATA') AS error_data
    FROM newest LEFT JOIN schedule_values s USING (schedule)
    WHERE status IN ('NO_DATA', 'ERROR_DATA') AND NOT covers(s, check_time - INTERVAL 1 DAY)
    GROUP BY check_day
), calendar AS (
    SELECT check_day,
        CASE
            WHEN check_day NOT IN (SELECT file_date FROM check_log_lines) THEN 'no_file'
            WHEN check_day NOT IN (SELECT check_day FROM on_time) THEN 'no_checks'
            WHEN check_day NOT IN (SELECT check_day FROM newest) THEN 'no_failures'
            ELSE 'evaluated'
        END AS outcome
    FROM (SELECT DATE '2024-03-26' + CAST(unnest(range(13)) AS INT) AS check_day)
)
SELECT check_day, outcome,
    CASE WHEN outcome = 'no_checks' THEN 'NO_DATA' ELSE coalesce(worst, 'OK') END AS status,
    coalesce(no_data, []) AS no_data_tables, coalesce(error_data, []) AS error_data_tables
FROM calendar LEFT JOIN alerted USING (check_day)
