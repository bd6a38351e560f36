WITH counted AS (
    SELECT tbl_name, CAST(moment AS DATE) AS data_day, count(*) AS n
    FROM (
        SELECT 'orders' AS tbl_name, o_orderdate AS moment FROM orders
        UNION ALL SELECT 'lineitem', l_shipdate FROM lineitem
        UNION ALL SELECT 'events', ts FROM events
    )
    WHERE moment IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT tbl_name,
        CAST(unnest(generate_series(min(data_day), max(data_day), INTERVAL 1 DAY)) AS DATE) AS data_day
    FROM counted
    GROUP BY tbl_name
)
SELECT tbl_name, data_day, data_day + 1 AS check_day, coalesce(n, 0) AS row_count,
    CASE WHEN n > 0 THEN 'HAS_DATA' ELSE 'NO_DATA' END AS status
FROM calendar LEFT JOIN counted USING (tbl_name, data_day)
