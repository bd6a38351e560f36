-- uses: pairs, deciding
WITH runs AS (
    SELECT schema_name, tbl_name, check_day, alert_status IS NOT NULL AS stands,
        CAST(unnest(generate_series(1, 24)) AS INT) AS run_hour
    FROM deciding
), seen AS (
    SELECT tbl_name, check_day, run_hour,
        status IN ('NO_DATA', 'ERROR_DATA') AND NOT gap_expected AS alerted
    FROM pairs JOIN runs USING (tbl_name, check_day)
    WHERE failing AND hour(check_time) < run_hour
    QUALIFY row_number() OVER (
        PARTITION BY tbl_name, check_day, run_hour
        ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
    ) = 1
)
SELECT schema_name, run_hour,
    count(*) FILTER (alerted) AS alerts,
    count(*) FILTER (alerted AND NOT stands) AS premature,
    count(*) FILTER (stands AND alerted IS NOT TRUE) AS missed
FROM runs LEFT JOIN seen USING (tbl_name, check_day, run_hour)
GROUP BY ALL
