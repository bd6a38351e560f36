-- uses: list_rows, newest_list
SELECT coalesce(o.tbl_name, n.tbl_name) AS tbl_name,
    CASE WHEN o.tbl_name IS NULL THEN 'insert' WHEN n.tbl_name IS NULL THEN 'delete'
        WHEN old_schedule IS DISTINCT FROM new_schedule THEN 'update' ELSE 'keep' END AS action,
    old_schedule, new_schedule
FROM (SELECT tbl_name, min(listed_schedule) AS old_schedule FROM list_rows GROUP BY ALL) o
FULL JOIN (SELECT tbl_name, min(listed_schedule) AS new_schedule FROM newest_list GROUP BY ALL) n
    ON o.tbl_name = n.tbl_name
