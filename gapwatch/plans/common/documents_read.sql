-- Every result document with its content, which is null unless it is readable.
SELECT run_id, site, written_at, doc IS NOT NULL AS readable,
    doc ->> 'status' AS status,
    doc ->> 'message' AS message,
    doc ->> 'timestamp' AS completed,
    CASE WHEN readable THEN coalesce(CAST(doc -> 'no_data_tables' AS VARCHAR[]), []) END
        AS no_data_tables,
    CASE WHEN readable THEN coalesce(CAST(doc -> 'error_data_tables' AS VARCHAR[]), []) END
        AS error_data_tables,
    coalesce(
        nullif(regexp_extract(message, '\d{4}-\d\d-\d\d'), ''), strftime(written_at, '%Y-%m-%d')
    ) AS report_date,
    len(no_data_tables) = 1 AND contains(no_data_tables[1], 'No data quality check records found')
        AS unchecked,
    CASE
        WHEN unchecked
            THEN '[DWH_ALERT][TH2] Chưa có dữ liệu kiểm tra table trong ngày ' || report_date
        WHEN len(no_data_tables) + len(error_data_tables) > 0
            THEN '[DWH_ALERT][TH2] Data Quality Alert [' || report_date || ']'
    END AS subject
FROM (
    SELECT *,
        CASE WHEN json_type(parsed) = 'OBJECT'
            AND list_has_all(
                ['VARCHAR', 'NULL'], json_type(parsed, ['$.status', '$.message', '$.timestamp'])
            )
            AND list_has_all(
                ['ARRAY', 'NULL'], json_type(parsed, ['$.no_data_tables', '$.error_data_tables'])
            )
            AND list_has_all(['VARCHAR'], json_type(parsed, '$.no_data_tables[*]'))
            AND list_has_all(['VARCHAR'], json_type(parsed, '$.error_data_tables[*]'))
        THEN parsed END AS doc
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM result_documents)
)
