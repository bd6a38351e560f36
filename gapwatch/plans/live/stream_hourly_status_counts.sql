-- uses: checks
SELECT schema_name, date_trunc('hour', check_time) AS hour_start, count(*) AS checks,
    count(*) FILTER (status = 'HAS_DATA') AS has_data,
    count(*) FILTER (status = 'NO_DATA') AS no_data,
    count(*) FILTER (status = 'ERROR_DATA') AS error_data,
    count(*) FILTER (status IS NULL OR status NOT IN ('HAS_DATA', 'NO_DATA', 'ERROR_DATA')) AS other
FROM checks
GROUP BY ALL
