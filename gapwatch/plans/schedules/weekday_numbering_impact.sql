-- uses: deciding
WITH as_cron AS (
    SELECT v.* REPLACE (coalesce((
        SELECT list((number + 1) % 7)
        FROM schedule_items i, range(8) numbers(number)
        WHERE i.schedule = v.schedule AND field = 5 AND number BETWEEN low AND high
    ), []) AS weekdays)
    FROM schedule_values v
), judged AS (
    SELECT tbl_name, NOT gap_expected AS actual, NOT covers(s, check_time - INTERVAL 1 DAY) AS common
    FROM deciding LEFT JOIN as_cron s USING (schedule)
    WHERE status IN ('NO_DATA', 'ERROR_DATA')
)
SELECT tbl_name,
    count(*) FILTER (actual) AS alerts_actual,
    count(*) FILTER (common) AS alerts_common,
    count(*) FILTER (actual AND NOT common) AS days_silenced,
    count(*) FILTER (common AND NOT actual) AS days_added
FROM judged
GROUP BY tbl_name
HAVING bool_or(actual <> common)
