-- uses: watched
WITH volumes AS (
    SELECT schema_name, check_day, count(DISTINCT tbl_name) FILTER (failing) AS failing_tables
    FROM watched
    GROUP BY ALL
)
SELECT v.schema_name, v.check_day, v.failing_tables, CAST(count(*) AS INT) AS history_days,
    median(h.failing_tables) AS usual
FROM volumes v JOIN volumes h
    ON h.schema_name = v.schema_name AND v.check_day - h.check_day IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY v.schema_name, v.check_day, v.failing_tables
HAVING history_days >= 4 AND v.failing_tables >= 2 * usual + 3
