-- uses: pairs
SELECT tbl_name, check_time, status, note, schedule,
    CASE WHEN NOT failing THEN 'ok' WHEN gap_expected THEN 'expected_gap' ELSE 'failing' END AS state
FROM pairs
WHERE status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tbl_name ORDER BY check_time DESC, status, note NULLS FIRST, schedule NULLS FIRST
) = 1
