WITH tested AS (
    SELECT 'orders' AS tbl_name, CAST(o_orderdate AS DATE) AS data_day, MAP {
        'missing o_custkey': o_custkey IS NULL,
        'missing o_orderstatus': o_orderstatus IS NULL,
        'missing o_totalprice': o_totalprice IS NULL,
        'price not positive': o_totalprice <= 0,
        'unknown order status': o_orderstatus NOT IN ('F', 'O', 'P'),
        'repeated key': count(*) OVER (PARTITION BY o_orderkey) > 1
    } AS tests
    FROM orders
    UNION ALL
    SELECT 'lineitem', CAST(l_shipdate AS DATE) AS data_day, MAP {
        'missing l_linenumber': l_linenumber IS NULL,
        'missing l_partkey': l_partkey IS NULL,
        'missing l_quantity': l_quantity IS NULL,
        'missing l_extendedprice': l_extendedprice IS NULL,
        'quantity not positive': l_quantity <= 0,
        'price not positive': l_extendedprice <= 0,
        'discount out of range': l_discount < 0 OR l_discount > 1,
        'unknown return flag': l_returnflag NOT IN ('A', 'N', 'R'),
        'l_orderkey not in orders':
            l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL),
        'repeated key': count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
    }
    FROM lineitem
    UNION ALL
    SELECT 'events', CAST(ts AS DATE) AS data_day, MAP {
        'missing user_id': user_id IS NULL,
        'missing event_type': event_type IS NULL,
        'negative value': value < 0,
        'repeated key': count(*) OVER (PARTITION BY event_id) > 1
    }
    FROM events
), findings AS (
    SELECT tbl_name AS found_in, data_day AS found_on, place,
        defect || ': ' || count(*) || ' rows' AS finding
    FROM (
        SELECT tbl_name, data_day, unnest(map_keys(tests)) AS defect,
            unnest(map_values(tests)) AS found, generate_subscripts(map_keys(tests), 1) AS place
        FROM tested
    )
    WHERE found
    GROUP BY tbl_name, data_day, place, defect
), days AS (
    SELECT tbl_name, data_day, count(*) AS row_count,
        count(*) FILTER (list_contains(map_values(tests), true)) AS bad_rows
    FROM tested
    GROUP BY ALL
)
SELECT tbl_name, data_day, data_day + 1 AS check_day, row_count, bad_rows,
    CASE WHEN bad_rows > 0 THEN 'ERROR_DATA' ELSE 'HAS_DATA' END AS status,
    coalesce(string_agg(finding, '; ' ORDER BY place), row_count || ' rows') AS note
FROM days LEFT JOIN findings ON found_in = tbl_name AND found_on IS NOT DISTINCT FROM data_day
GROUP BY tbl_name, data_day, row_count, bad_rows
