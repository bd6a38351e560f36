-- uses: pairs
-- Each watched table's distinct check times that have a status.
SELECT schema_name, tbl_name, check_day, check_time, bool_or(failing) AS down,
    bool_or(failing AND NOT gap_expected) AS unexpected
FROM pairs
WHERE status IS NOT NULL
GROUP BY ALL
