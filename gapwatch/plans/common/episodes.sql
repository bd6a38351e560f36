-- uses: times
SELECT schema_name, tbl_name,
    min(check_time) AS started_at,
    max(check_time) FILTER (down) AS last_down_at,
    max(check_time) FILTER (NOT down) AS recovered_at,
    count(*) FILTER (down) AS down_times,
    date_diff('second', started_at, recovered_at) AS duration_seconds,
    bool_or(unexpected) AS unexpected
FROM (
    SELECT *, count(*) FILTER (NOT down) OVER (PARTITION BY tbl_name ORDER BY check_time DESC) AS run
    FROM times
)
GROUP BY schema_name, tbl_name, run
HAVING bool_or(down)
