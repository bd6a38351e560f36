-- uses: watched
WITH arrivals AS (
    SELECT tbl_name, check_day, min(check_time) AS arrived_at,
        date_diff('second', CAST(check_day AS TIMESTAMP), arrived_at) AS seconds
    FROM watched
    WHERE status = 'HAS_DATA'
    GROUP BY tbl_name, check_day
)
SELECT tbl_name, check_day, arrived_at, count(*) OVER previous AS compared_days,
    CAST(seconds - max(seconds) OVER previous AS INT) AS delay_seconds
FROM arrivals
WINDOW previous AS (
    PARTITION BY tbl_name ORDER BY check_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY compared_days >= 7 AND delay_seconds >= 3600
