-- uses: documents_read
WITH expected AS (
    SELECT site, CAST(
        unnest(generate_series(CAST(min(written_at) AS DATE), DATE '2024-03-25', INTERVAL 1 DAY))
        AS DATE
    ) AS due_day
    FROM documents_read
    GROUP BY site
), silent AS (
    SELECT * FROM expected
    EXCEPT
    SELECT site, CAST(written_at AS DATE) FROM documents_read WHERE readable
)
SELECT site, min(due_day) AS first_day, max(due_day) AS last_day, CAST(count(*) AS INT) AS days,
    last_day = '2024-03-25' AS ongoing
FROM (
    SELECT *, due_day - CAST(row_number() OVER (PARTITION BY site ORDER BY due_day) AS INT) AS run
    FROM silent
)
GROUP BY site, run
