-- uses: documents_read
SELECT *, count(*) OVER (PARTITION BY site, report_date) AS runs
FROM documents_read
WHERE readable
QUALIFY row_number() OVER (PARTITION BY site, report_date ORDER BY written_at DESC, run_id DESC) = 1
