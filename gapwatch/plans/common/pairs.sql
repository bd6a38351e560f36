-- uses: checks, list_rows, schedule_values
-- Every check with every list row of its table.
SELECT p.*, covers(s, check_time - INTERVAL 1 DAY) AS gap_expected
FROM (
    SELECT *, coalesce(listed_schedule, own_schedule) AS schedule
    FROM checks JOIN list_rows USING (tbl_name)
) p
LEFT JOIN schedule_values s USING (schedule)
