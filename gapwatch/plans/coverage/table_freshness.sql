-- uses: checks, list_rows, schedule_values
WITH seen AS (
    SELECT tbl_name, max(check_time) AS last_check_time,
        max(check_time) FILTER (status = 'HAS_DATA') AS last_data_time,
        CAST(DATE '2024-03-25' - CAST(last_data_time AS DATE) AS INT) AS days_stale
    FROM (SELECT DISTINCT tbl_name FROM list_rows)
    LEFT JOIN (SELECT * FROM checks WHERE check_day <= '2024-03-25') USING (tbl_name)
    GROUP BY tbl_name
), loads AS (
    SELECT tbl_name, last_data_time + to_days(CAST(unnest(range(days_stale)) AS INT)) AS due_at
    FROM seen
), missed AS (
    SELECT tbl_name
    FROM loads JOIN list_rows USING (tbl_name)
    LEFT JOIN schedule_values s ON s.schedule = listed_schedule
    GROUP BY tbl_name, due_at
    HAVING NOT bool_or(covers(s, due_at))
)
SELECT *,
    CASE WHEN days_stale IS NOT NULL
        THEN (SELECT CAST(count(*) AS INT) FROM missed WHERE missed.tbl_name = seen.tbl_name)
    END AS missed_loads
FROM seen
