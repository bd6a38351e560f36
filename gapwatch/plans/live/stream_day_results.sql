-- uses: day_lists
SELECT check_day, status, no_data_tables, error_data_tables FROM day_lists
