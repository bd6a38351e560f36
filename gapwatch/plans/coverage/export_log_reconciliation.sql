-- uses: checks, export_rows
WITH sides AS (
    SELECT trim(tbl_name, e' \t\n\x0b\f\r') AS tbl_name, check_time, status, true AS logged
    FROM checks
    UNION ALL
    SELECT tbl_name, date_trunc('second', check_time), status, false
    FROM export_rows
    WHERE tbl_name IS NOT NULL
), compared AS (
    SELECT tbl_name, check_time,
        list_sort(list_distinct(list(CASE WHEN logged THEN status END))) AS log_statuses,
        list_sort(list_distinct(list(CASE WHEN NOT logged THEN status END))) AS export_statuses,
        count(*) FILTER (logged) AS log_rows,
        count(*) FILTER (NOT logged) AS export_rows
    FROM sides
    WHERE CAST(check_time AS DATE) BETWEEN '2023-12-01' AND '2023-12-07'
    GROUP BY ALL
)
SELECT tbl_name, check_time,
    CASE WHEN export_rows = 0 THEN 'log_only' WHEN log_rows = 0 THEN 'export_only'
        WHEN log_statuses <> export_statuses THEN 'status_differs' END AS finding,
    log_statuses, export_statuses, log_rows, export_rows
FROM compared
WHERE finding IS NOT NULL
