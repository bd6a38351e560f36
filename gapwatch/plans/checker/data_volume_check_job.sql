WITH counted AS (
    SELECT tbl_name, CAST(moment AS DATE) AS data_day, count(*) AS row_count
    FROM (
        SELECT 'orders' AS tbl_name, o_orderdate AS moment FROM orders
        UNION ALL SELECT 'lineitem', l_shipdate FROM lineitem
        UNION ALL SELECT 'events', ts FROM events
    )
    WHERE moment IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN count(*) OVER previous >= 7 THEN median(row_count) OVER previous END AS usual
    FROM counted
    WINDOW previous AS (
        PARTITION BY tbl_name ORDER BY data_day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT tbl_name, data_day, data_day + 1 AS check_day, row_count, usual AS usual_rows,
    CASE WHEN row_count NOT BETWEEN usual / 2 AND usual * 2 THEN 'WARNING' ELSE 'HAS_DATA' END
        AS status,
    concat(
        row_count, ' rows',
        CASE WHEN status = 'WARNING' THEN ', usually ' || CAST(floor(usual) AS BIGINT) END
    ) AS note
FROM compared
