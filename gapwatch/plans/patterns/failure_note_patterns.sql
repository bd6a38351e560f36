-- uses: checks
SELECT status,
    trim(regexp_replace(regexp_replace(lowered, '\d+', '#', 'g'), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
        AS pattern,
    count(*) AS checks, count(DISTINCT tbl_name) AS tables,
    min(check_day) AS first_day, max(check_day) AS last_day
FROM (
    SELECT *, translate(
        nfc_normalize(split_part(coalesce(note, ''), e'\n', 1)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS lowered
    FROM checks
    WHERE failing
)
GROUP BY ALL
