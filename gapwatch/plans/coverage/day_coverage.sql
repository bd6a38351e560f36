-- uses: history_days, watched
SELECT check_day,
    (SELECT count(*) FROM timed_log l WHERE l.check_day = d.check_day) AS log_rows,
    coalesce(checks, 0) AS watched_checks,
    coalesce(tables, 0) AS checked_tables,
    (SELECT count(DISTINCT tbl_name) FROM list_rows) - checked_tables AS unchecked_tables,
    watched_checks > 0 AS has_checks,
    coalesce(check_day <= (SELECT max(check_day) FROM timed_log), false) AS has_rows_since
FROM history_days d
LEFT JOIN (
    SELECT check_day, count(*) AS checks, count(DISTINCT tbl_name) AS tables
    FROM watched
    GROUP BY check_day
) USING (check_day)
