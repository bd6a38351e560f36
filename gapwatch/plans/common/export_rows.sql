SELECT trim(tbl_name, e' \t\n\x0b\f\r') AS tbl_name, tbl_name AS exported_name, status, note,
    data_non_exists_time,
    CASE
        WHEN regexp_full_match(written, '(?i)\d\d-[a-z]{3}-\d\d (0[1-9]|1[0-2])(\.[0-5]\d){2}\.\d{6} [ap]m')
            THEN try_strptime(written[:7] || '20' || upper(written[8:]), '%d-%b-%Y %I.%M.%S.%f %p')
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND written >= '0001'
            THEN try_cast(written AS TIMESTAMP)
    END AS check_time
FROM (SELECT *, trim(check_date, e' \t\n\x0b\f\r') AS written FROM check_export)
