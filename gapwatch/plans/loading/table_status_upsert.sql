-- uses: checks, delivered
SELECT tbl_name, check_time, status, note,
    min(check_time) OVER same_table AS first_check_time,
    max(check_time) FILTER (status = 'HAS_DATA') OVER same_table AS last_data_time,
    max(check_time) FILTER (failing) OVER same_table AS last_failure_time
FROM (SELECT * FROM checks UNION ALL BY NAME SELECT * FROM delivered)
WINDOW same_table AS (PARTITION BY tbl_name)
QUALIFY row_number() OVER (
    PARTITION BY tbl_name ORDER BY check_time DESC, status NULLS FIRST, note NULLS FIRST
) = 1
