-- uses: checked_days
SELECT CAST(date_trunc('month', check_day) AS DATE) AS month,
    CASE grouping(schema_name, tbl_name) WHEN 0 THEN 'table' WHEN 1 THEN 'schema' ELSE 'all' END
        AS level,
    schema_name, tbl_name, count(*) AS checked_days,
    count(*) FILTER (alert_status = 'NO_DATA') AS no_data_days,
    count(*) FILTER (alert_status = 'ERROR_DATA') AS error_days,
    count(*) FILTER (alert_status IS NULL) / count(*) AS availability
FROM checked_days
GROUP BY month, ROLLUP (schema_name, tbl_name)
