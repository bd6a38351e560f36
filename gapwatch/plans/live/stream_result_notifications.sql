-- uses: last_runs
SELECT site, report_date, run_id, subject FROM last_runs WHERE subject IS NOT NULL
