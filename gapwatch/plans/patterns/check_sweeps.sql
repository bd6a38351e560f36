-- uses: checks
WITH marked AS (
    SELECT *, check_time > INTERVAL 600 SECOND
        + lag(check_time) OVER (PARTITION BY schema_name ORDER BY check_time) AS opens
    FROM checks
)
SELECT schema_name, min(check_time) AS started_at, max(check_time) AS ended_at, count(*) AS checks,
    count(DISTINCT tbl_name) AS tables, count(DISTINCT tbl_name) FILTER (failing) AS failing_tables
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY schema_name ORDER BY check_time) AS sweep
    FROM marked
)
GROUP BY schema_name, sweep
