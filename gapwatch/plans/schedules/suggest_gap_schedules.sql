-- uses: checks
WITH weekdays AS (
    SELECT tbl_name, (dayofweek(check_day - 1) + 1) % 7 AS weekday,
        count(DISTINCT check_day) AS observed,
        observed - count(DISTINCT check_day) FILTER (status = 'HAS_DATA') AS empties,
        observed >= 4 AND 5 * empties >= 4 * observed AS gap
    FROM checks
    WHERE status IN ('HAS_DATA', 'NO_DATA')
    GROUP BY tbl_name, weekday
)
SELECT tbl_name,
    '* * * * ' || string_agg(weekday, ',' ORDER BY weekday) FILTER (gap) AS suggested_schedule,
    CAST(sum(empties) AS BIGINT) AS empty_days,
    CAST(sum(empties) FILTER (gap) AS BIGINT) AS explained_days
FROM weekdays
GROUP BY tbl_name
HAVING count(*) FILTER (gap) BETWEEN 1 AND 6
