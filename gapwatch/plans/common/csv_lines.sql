-- The data lines of both kinds of file with their unquoted fields, which are null if broken.
SELECT *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields
FROM (
    SELECT 'log' AS kind, * FROM check_log_lines
    UNION ALL
    SELECT 'list', * FROM watch_list_lines
)
WHERE line_no > 1 AND line <> ''
