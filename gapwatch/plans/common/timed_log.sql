-- Every log row with its check time, which is null unless valid.
SELECT *, CAST(check_time AS DATE) AS check_day
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(check_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND check_date >= '0001'
            THEN try_cast(check_date AS TIMESTAMP)
        END AS check_time
    FROM check_log
)
