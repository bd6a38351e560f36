-- uses: pairs
SELECT *,
    CASE WHEN status IN ('NO_DATA', 'ERROR_DATA') AND NOT gap_expected THEN status END AS alert_status
FROM pairs
WHERE failing
QUALIFY row_number() OVER (
    PARTITION BY tbl_name, check_day
    ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
) = 1
