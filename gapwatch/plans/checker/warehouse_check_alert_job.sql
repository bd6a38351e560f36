WITH tested AS (
    SELECT 'orders' AS tbl_name, CAST(o_orderdate AS DATE) AS data_day,
        'NULL' IN json_type(to_json(t), '$.*')
            OR NOT (o_totalprice > 0 AND isfinite(o_totalprice))
            OR count(*) OVER (PARTITION BY o_orderkey) > 1 AS bad
    FROM orders t
    UNION ALL
    SELECT 'lineitem', CAST(l_shipdate AS DATE),
        'NULL' IN json_type(to_json(t), '$.*')
            OR NOT (l_quantity > 0 AND isfinite(l_quantity))
            OR NOT (l_extendedprice > 0 AND isfinite(l_extendedprice))
            OR count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
    FROM lineitem t
), calendar AS (
    SELECT data_day, unnest(['lineitem', 'orders']) AS tbl_name
    FROM (
        SELECT CAST(unnest(generate_series(min(data_day), max(data_day), INTERVAL 1 DAY)) AS DATE)
        FROM tested
    ) days(data_day)
), judged AS (
    SELECT tbl_name, data_day + 1 AS check_day,
        CASE WHEN count(bad) = 0 THEN 'NO_DATA' WHEN bool_or(bad) THEN 'ERROR_DATA' END AS failure,
        tbl_name = 'orders' AND isodow(data_day) >= 6 AS excused
    FROM calendar LEFT JOIN tested USING (tbl_name, data_day)
    GROUP BY tbl_name, data_day
), lists AS (
    SELECT check_day,
        coalesce(list_sort(list(tbl_name) FILTER (failure = 'NO_DATA' AND NOT excused)), []) AS absent,
        coalesce(list_sort(list(tbl_name) FILTER (failure = 'ERROR_DATA' AND NOT excused)), []) AS bad,
        coalesce(list(tbl_name) FILTER (failure IS NOT NULL AND excused), []) AS excused_tables
    FROM judged GROUP BY check_day
)
SELECT check_day,
    CASE WHEN len(bad) > 0 THEN 'ERROR_DATA' WHEN len(absent) > 0 THEN 'NO_DATA' ELSE 'OK' END AS status,
    absent AS no_data_tables, bad AS error_data_tables, excused_tables,
    if(status = 'OK', NULL, '[DWH_ALERT][TH2] Data Quality Alert [' || check_day || ']') AS subject
FROM lists
