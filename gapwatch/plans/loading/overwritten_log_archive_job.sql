-- uses: log_records
WITH versions AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY file_date) AS INTEGER) AS version
    FROM (SELECT DISTINCT string_split(file_name, '/')[-1] AS path, file_date FROM check_log_lines)
), records AS (
    SELECT path, version, tbl_name IS NOT NULL AND check_time IS NOT NULL AS is_check,
        [tbl_name, status, CAST(check_time AS VARCHAR), note, own_schedule] AS content
    FROM log_records r
    JOIN versions v ON path = string_split(file_name, '/')[-1] AND r.file_date = v.file_date
), sightings AS (
    SELECT path, version, lag(version) OVER (PARTITION BY path, content ORDER BY version) AS seen_in
    FROM (SELECT DISTINCT path, version, content FROM records WHERE is_check)
), counted AS (
    SELECT path, file_date, version, count(s.path) AS checks,
        count(s.path) - count(seen_in) AS new_checks,
        count(*) FILTER (seen_in = version - 1) AS stayed
    FROM versions LEFT JOIN sightings s USING (path, version)
    GROUP BY ALL
), rejected AS (
    SELECT path, version, count(*) AS lines FROM records WHERE NOT is_check GROUP BY ALL
)
SELECT path, file_date, version, checks, new_checks,
    lag(checks, 1, 0) OVER earlier - stayed AS vanished_checks,
    CAST(sum(new_checks) OVER earlier AS BIGINT) AS archived_checks,
    coalesce(lines, 0) AS rejected_lines
FROM counted LEFT JOIN rejected USING (path, version)
WINDOW earlier AS (PARTITION BY path ORDER BY version)
