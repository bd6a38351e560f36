WITH linked AS (
    SELECT 'orders' AS tbl_name, 'customer' AS target_table, o_orderdate AS dated,
        o_custkey AS value, o_custkey IN (SELECT c_custkey FROM customer) AS found
    FROM orders
    UNION ALL
    SELECT 'orders', 'lineitem', o_orderdate, o_orderkey, o_orderkey IN (SELECT l_orderkey FROM lineitem)
    FROM orders
    UNION ALL
    SELECT 'lineitem', 'orders', l_shipdate, l_orderkey, l_orderkey IN (SELECT o_orderkey FROM orders)
    FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'part', l_shipdate, l_partkey, l_partkey IN (SELECT p_partkey FROM part)
    FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'supplier', l_shipdate, l_suppkey, l_suppkey IN (SELECT s_suppkey FROM supplier)
    FROM lineitem
), tested AS (
    SELECT tbl_name, target_table, CAST(dated AS DATE) AS data_day,
        if(found IS TRUE, NULL, value) AS missing
    FROM linked
)
SELECT tbl_name, target_table, data_day, data_day + 1 AS check_day, count(*) AS row_count,
    count(missing) AS unmatched_rows, count(DISTINCT missing) AS missing_keys,
    if(count(missing) > 0, 'ERROR_DATA', 'HAS_DATA') AS status
FROM tested
GROUP BY tbl_name, target_table, data_day
