-- uses: alerts
WITH tables AS (
    SELECT schema_name, tbl_name, count(*) AS alert_days,
        count(*) FILTER (EXISTS (
            SELECT * FROM checks c
            WHERE c.tbl_name = a.tbl_name AND c.check_day = a.check_day
                AND c.status = 'HAS_DATA' AND c.check_time > a.check_time
        )) AS recovered_days
    FROM alerts a
    GROUP BY schema_name, tbl_name
)
SELECT schema_name,
    CAST(row_number() OVER (PARTITION BY schema_name ORDER BY alert_days DESC, tbl_name) AS INT)
        AS position,
    tbl_name, alert_days, recovered_days,
    alert_days / sum(alert_days) OVER (PARTITION BY schema_name) AS alert_share
FROM tables
QUALIFY position <= 10
