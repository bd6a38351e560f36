-- uses: checks, list_rows
SELECT tbl_name, status, check_time, note, own_schedule, listed_schedule
FROM (SELECT * FROM checks QUALIFY check_time = max(check_time) OVER (PARTITION BY tbl_name))
JOIN list_rows USING (tbl_name)
WHERE failing AND check_day >= '2024-03-25'
