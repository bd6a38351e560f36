-- uses: error_days
SELECT a.tbl_name AS tbl_a, b.tbl_name AS tbl_b, a.days AS days_a, b.days AS days_b,
    count(*) AS shared_days, count(*) / (a.days + b.days - count(*)) AS similarity
FROM error_days a JOIN error_days b USING (schema_name, check_day)
WHERE a.tbl_name < b.tbl_name
GROUP BY a.tbl_name, b.tbl_name, a.days, b.days
HAVING shared_days >= 3 AND similarity >= 0.5
