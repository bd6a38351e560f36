-- uses: log_records, list_records
-- Every schedule text of any input, split into its fields.
SELECT schedule, regexp_extract_all(schedule, '[^ \t\n\v\f\r]+') AS fields
FROM (
    SELECT data_non_exists_time AS schedule FROM check_log
    UNION SELECT data_non_exists_time FROM watched_tables
    UNION SELECT data_non_exists_time FROM check_export
    UNION SELECT unnest([own_schedule, own_cut]) FROM log_records
    UNION SELECT unnest([listed_schedule, listed_cut]) FROM list_records
)
WHERE schedule IS NOT NULL
