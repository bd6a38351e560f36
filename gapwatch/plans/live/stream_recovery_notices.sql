-- uses: watched
SELECT tbl_name, check_day, first_failed_at, last_failed_at, min(check_time) AS recovered_at
FROM watched JOIN (
    SELECT tbl_name, check_day, min(check_time) AS first_failed_at, max(check_time) AS last_failed_at
    FROM watched
    WHERE failing
    GROUP BY ALL
) USING (tbl_name, check_day)
WHERE status = 'HAS_DATA' AND check_time > last_failed_at
GROUP BY ALL
