-- uses: last_runs
SELECT report_date,
    count(*) FILTER (kind = 'unchecked') AS unchecked_sites,
    count(*) FILTER (kind = 'error') AS error_sites,
    count(*) FILTER (kind = 'no data') AS no_data_sites,
    count(*) FILTER (kind = 'ok') AS ok_sites,
    CAST(sum(CASE WHEN kind = 'unchecked' THEN 0 ELSE listed END) AS BIGINT) AS listed_tables,
    CAST(sum(runs - 1) AS BIGINT) AS superseded_runs
FROM (
    SELECT *,
        CASE WHEN unchecked THEN 'unchecked' WHEN len(error_data_tables) > 0 THEN 'error'
            WHEN len(no_data_tables) > 0 THEN 'no data' ELSE 'ok' END AS kind,
        list_unique(list_filter(
            no_data_tables || error_data_tables,
            lambda entry: NOT contains(entry, 'No data quality check records found')
        )) AS listed
    FROM last_runs
)
GROUP BY report_date
