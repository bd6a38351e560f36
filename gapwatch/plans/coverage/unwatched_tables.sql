-- uses: checks, list_rows
WITH spellings AS (
    SELECT tbl_name, translate(
        trim(tbl_name, e' \t\n\x0b\f\r'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS folded
    FROM (SELECT tbl_name FROM checks UNION SELECT tbl_name FROM list_rows)
), listed AS (
    SELECT folded, min(tbl_name) AS likely_name
    FROM spellings SEMI JOIN list_rows USING (tbl_name)
    GROUP BY folded
)
SELECT tbl_name, count(*) AS checks, count(*) FILTER (failing) AS failing_checks,
    max(check_time) AS last_check_time, likely_name
FROM checks JOIN spellings USING (tbl_name) LEFT JOIN listed USING (folded)
WHERE tbl_name NOT IN (SELECT tbl_name FROM list_rows)
GROUP BY tbl_name, likely_name
