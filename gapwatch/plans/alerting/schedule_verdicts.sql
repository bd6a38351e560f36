-- uses: deciding
SELECT tbl_name, check_day, status, check_time, note, schedule,
    check_time - INTERVAL 1 DAY AS data_time,
    CAST((dayofweek(data_time) + 1) % 7 AS INT) AS data_weekday,
    CASE WHEN gap_expected THEN 'MATCH' ELSE 'UNMATCH' END AS verdict
FROM deciding
