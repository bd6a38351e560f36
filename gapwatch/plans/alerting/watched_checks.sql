-- uses: pairs
SELECT tbl_name, status, check_time, note, schedule,
    CASE WHEN listed_schedule IS NOT NULL THEN 'list' WHEN own_schedule IS NOT NULL THEN 'log'
        ELSE 'none' END AS schedule_source,
    gap_expected
FROM pairs
