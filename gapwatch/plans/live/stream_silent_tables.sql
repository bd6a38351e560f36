-- uses: watched
SELECT *, date_diff('second', silent_from, coalesce(resumed_at, TIMESTAMP '2024-03-26'))
    AS silent_seconds
FROM (
    SELECT tbl_name, check_time AS silent_from,
        lead(check_time) OVER (PARTITION BY tbl_name ORDER BY check_time) AS resumed_at
    FROM (SELECT DISTINCT tbl_name, check_time FROM watched WHERE check_day < '2024-03-26')
)
WHERE silent_seconds > 36 * 3600
