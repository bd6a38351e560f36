-- uses: pairs
SELECT tbl_name, count(DISTINCT check_day) AS gap_days,
    count(DISTINCT check_day) FILTER (status = 'HAS_DATA') AS days_with_data,
    days_with_data / gap_days AS data_share,
    max(check_day) FILTER (status = 'HAS_DATA') AS last_day_with_data
FROM pairs
WHERE gap_expected
GROUP BY tbl_name
HAVING gap_days >= 4 AND 2 * days_with_data >= gap_days
