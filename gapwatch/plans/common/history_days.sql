SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2024-03-25', INTERVAL 1 DAY)) AS DATE)
    AS check_day
