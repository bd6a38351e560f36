-- uses: alerts, history_days
WITH marked AS (
    SELECT *, check_day - 1 IS DISTINCT FROM lag(check_day) OVER by_day AS opens
    FROM alerts SEMI JOIN history_days USING (check_day)
    WINDOW by_day AS (PARTITION BY tbl_name ORDER BY check_day)
)
SELECT tbl_name, first_day, max(check_day) AS last_day, CAST(count(*) AS INT) AS days,
    CAST(count(*) FILTER (status = 'ERROR_DATA') AS INT) AS error_days,
    last_day = '2024-03-25' AS ongoing
FROM (
    SELECT *, max(check_day) FILTER (opens) OVER (PARTITION BY tbl_name ORDER BY check_day)
        AS first_day
    FROM marked
)
GROUP BY tbl_name, first_day
HAVING count(*) >= 2
