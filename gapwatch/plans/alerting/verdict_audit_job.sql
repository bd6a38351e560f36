-- uses: deciding
SELECT tbl_name, check_day, status,
    CASE WHEN gap_expected THEN 'MATCH' ELSE 'UNMATCH' END AS verdict,
    concat(
        verdict, ': ', tbl_name, ' missing data for ', check_day - 1,
        CASE WHEN gap_expected THEN ' is allowed by schedule ' ELSE ' does not match ' END, schedule
    ) AS reason
FROM deciding
WHERE status IN ('NO_DATA', 'ERROR_DATA')
