-- uses: checks, list_rows
-- The checks of watched tables, each once.
SELECT * FROM checks WHERE tbl_name IN (SELECT tbl_name FROM list_rows)
