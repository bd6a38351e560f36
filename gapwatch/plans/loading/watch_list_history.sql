-- uses: list_records
WITH snapshots AS (
    SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM watch_list_lines)
), listed AS (
    SELECT tbl_name, file_date, next_date, min(listed_schedule) AS schedule
    FROM list_records JOIN snapshots USING (file_date)
    WHERE tbl_name IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, (lag(next_date) OVER by_date IS DISTINCT FROM file_date)
        OR (lag(schedule) OVER by_date IS DISTINCT FROM schedule) AS opens
    FROM listed
    WINDOW by_date AS (PARTITION BY tbl_name ORDER BY file_date)
)
SELECT tbl_name, valid_from, last(next_date ORDER BY file_date) AS valid_to, schedule
FROM (
    SELECT *, max(file_date) FILTER (opens) OVER (PARTITION BY tbl_name ORDER BY file_date)
        AS valid_from
    FROM marked
)
GROUP BY tbl_name, valid_from, schedule
