-- uses: timed_log
SELECT split(tbl_name, '.')[1] AS schema_name,
    count(*) AS log_rows,
    count(DISTINCT tbl_name) AS tables,
    count(*) FILTER (check_time IS NULL) AS bad_times,
    count(*) FILTER (status IS NULL) AS null_statuses,
    count(*) FILTER (status NOT IN ('HAS_DATA', 'NO_DATA', 'ERROR_DATA')) AS other_statuses,
    count(*) FILTER (tbl_name <> trim(tbl_name, e' \t\n\x0b\f\r')) AS padded_names,
    count(*) - count(DISTINCT (tbl_name, status, check_date, note, data_non_exists_time))
        AS repeated_rows,
    count(DISTINCT (tbl_name, check_time))
        FILTER (statuses > 1 AND tbl_name IS NOT NULL AND check_time IS NOT NULL)
        AS conflicting_times
FROM (
    SELECT *, count(DISTINCT status) OVER (PARTITION BY tbl_name, check_time) AS statuses
    FROM timed_log
)
GROUP BY schema_name
