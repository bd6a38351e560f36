-- uses: deciding
SELECT tbl_name, check_day, first_hidden_time, hidden_times,
    status AS deciding_status, check_time AS deciding_time,
    CASE WHEN status IN ('NO_DATA', 'ERROR_DATA') THEN 'excused' ELSE 'other_status' END AS cause
FROM deciding JOIN (
    SELECT tbl_name, check_day, min(check_time) AS first_hidden_time,
        count(DISTINCT check_time) AS hidden_times
    FROM pairs
    WHERE status IN ('NO_DATA', 'ERROR_DATA') AND NOT gap_expected
    GROUP BY ALL
) USING (tbl_name, check_day)
WHERE alert_status IS NULL
