-- uses: history_days, day_lists
SELECT check_day, false AS checked,
    '[DWH_ALERT][TH1] Chưa có dữ liệu kiểm tra table trong ngày ' || check_day AS subject,
    'TH1: Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày ' || check_day || '.' AS body
FROM history_days ANTI JOIN day_lists USING (check_day)
UNION ALL
SELECT check_day, true, '[DWH_ALERT][TH1] Data Quality Alert [' || check_day || ']',
    concat(
        'TH1: Spark phát hiện vấn đề dữ liệu trong ngày ', check_day, '.',
        CASE WHEN len(no_data_tables) > 0 THEN e'\n\nStatus = NO_DATA\n'
            || 'Danh sách bảng thiếu dữ liệu:' || e'\n' || array_to_string(no_data_tables, e'\n')
        END,
        CASE WHEN len(error_data_tables) > 0 THEN e'\n\nStatus = ERROR_DATA\n'
            || 'Danh sách bảng có dữ liệu lỗi:' || e'\n' || array_to_string(error_data_tables, e'\n')
        END
    )
FROM history_days JOIN day_lists USING (check_day)
WHERE status <> 'OK'
