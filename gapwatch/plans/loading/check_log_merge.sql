-- uses: checks, delivered
SELECT tbl_name, check_time, status, note, own_schedule AS data_non_exists_time,
    CASE WHEN min(side) OVER identity = max(side) OVER identity THEN side ELSE 'both' END AS origin
FROM (
    SELECT *, 'stored' AS side FROM checks
    UNION ALL BY NAME
    SELECT *, 'delivered' AS side FROM delivered
)
WINDOW identity AS (PARTITION BY tbl_name, check_time, status)
QUALIFY row_number() OVER (
    PARTITION BY tbl_name, check_time, status
    ORDER BY side, file_date DESC, file_name DESC, line_no DESC,
        note NULLS FIRST, own_schedule NULLS FIRST
) = 1
