-- uses: deciding
SELECT tbl_name, status, check_time, note, schedule FROM deciding WHERE check_day = '2024-03-25'
