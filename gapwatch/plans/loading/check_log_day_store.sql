-- uses: checks
SELECT check_day, tbl_name, status, check_time, note, own_schedule AS data_non_exists_time,
    count(*) AS copies
FROM checks
GROUP BY ALL
