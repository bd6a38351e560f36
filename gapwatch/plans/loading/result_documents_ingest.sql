-- uses: documents_read
SELECT run_id, site, written_at, readable, status, message, no_data_tables, error_data_tables,
    CASE
        WHEN regexp_full_match(completed, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
            AND completed >= '0001'
        THEN try_cast(completed AS TIMESTAMP)
    END AS completed_at,
    CASE WHEN readable THEN status IS NOT DISTINCT FROM CASE
        WHEN len(error_data_tables) > 0 THEN 'ERROR_DATA'
        WHEN len(no_data_tables) > 0 THEN 'NO_DATA'
        ELSE 'OK'
    END END AS consistent
FROM documents_read
