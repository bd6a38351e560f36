-- uses: checks
SELECT *, count(*) OVER (PARTITION BY tbl_name) AS days
FROM (SELECT DISTINCT schema_name, tbl_name, check_day FROM checks WHERE status = 'ERROR_DATA')
