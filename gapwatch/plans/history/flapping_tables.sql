-- uses: times
SELECT tbl_name, check_day, count(*) AS times, count(*) FILTER (down) AS down_times,
    count(*) FILTER (down <> was_down) AS flips, last(down ORDER BY check_time) AS ends_down
FROM (
    SELECT *, lag(down) OVER (PARTITION BY tbl_name, check_day ORDER BY check_time) AS was_down
    FROM times
)
GROUP BY tbl_name, check_day
HAVING flips >= 3
