-- uses: day_documents
SELECT check_day,
    CASE WHEN status = 'OK' THEN 'finish_ok' ELSE 'prepare_combined_email' END AS route,
    CASE
        WHEN unchecked
            THEN '[DWH_ALERT][TH2] Chưa có dữ liệu kiểm tra table trong ngày ' || check_day
        WHEN status <> 'OK' THEN '[DWH_ALERT][TH2] Data Quality Alert [' || check_day || ']'
    END AS subject,
    CASE WHEN status <> 'OK' THEN concat(
        '<h1>', message, '</h1>',
        CASE WHEN len(no_data_tables) > 0 AND NOT unchecked
            THEN '<h2>Status = NO_DATA</h2><p>Danh sách bảng thiếu dữ liệu:</p><ul><li>'
                || array_to_string(no_data_tables, '</li><li>') || '</li></ul>'
        END,
        CASE WHEN len(error_data_tables) > 0
            THEN '<h2>Status = ERROR_DATA</h2><p>Danh sách bảng có dữ liệu lỗi:</p><ul><li>'
                || array_to_string(error_data_tables, '</li><li>') || '</li></ul>'
        END
    ) END AS html
FROM (SELECT *, check_day NOT IN (SELECT check_day FROM day_lists) AS unchecked FROM day_documents)
WHERE check_day = '2024-03-25'
