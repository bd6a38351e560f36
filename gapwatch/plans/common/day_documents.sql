-- uses: history_days, day_lists
SELECT check_day, coalesce(status, 'NO_DATA') AS status,
    CASE
        WHEN failed THEN 'TH2: Spark phát hiện vấn đề dữ liệu trong ngày ' || check_day
        WHEN NOT failed THEN 'Data OK'
        ELSE 'Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày ' || check_day
    END AS message,
    coalesce(no_data_tables, ['No data quality check records found for ' || check_day])
        AS no_data_tables,
    coalesce(error_data_tables, []) AS error_data_tables
FROM history_days LEFT JOIN day_lists USING (check_day)
