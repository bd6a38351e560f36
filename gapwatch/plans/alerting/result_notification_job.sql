-- uses: documents_read
SELECT run_id, site,
    CASE WHEN NOT readable THEN 'unreadable' WHEN subject IS NULL THEN 'finish_ok'
        ELSE 'prepare_combined_email' END AS route,
    subject,
    CASE WHEN subject IS NOT NULL THEN concat(
        '<h1>', message, '</h1>',
        CASE WHEN len(no_data_tables) > 0 AND NOT unchecked
            THEN '<h2>Status = NO_DATA</h2><p>Danh sách bảng thiếu dữ liệu:</p><ul><li>'
                || array_to_string(no_data_tables, '</li><li>') || '</li></ul>'
        END,
        CASE WHEN len(error_data_tables) > 0 AND NOT unchecked
            THEN '<h2>Status = ERROR_DATA</h2><p>Danh sách bảng có dữ liệu lỗi:</p><ul><li>'
                || array_to_string(error_data_tables, '</li><li>') || '</li></ul>'
        END
    ) END AS html
FROM documents_read
