-- uses: watched
WITH closing AS (
    SELECT schema_name, tbl_name, check_day,
        CASE WHEN status IN ('HAS_DATA', 'NO_DATA', 'ERROR_DATA') THEN status ELSE 'OTHER' END AS kind
    FROM watched
    WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tbl_name, check_day ORDER BY check_time DESC, status) = 1
)
SELECT a.schema_name, a.kind AS from_status, b.kind AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.schema_name, a.kind) AS probability
FROM closing a JOIN closing b ON b.tbl_name = a.tbl_name AND b.check_day = a.check_day + 1
GROUP BY a.schema_name, a.kind, b.kind
