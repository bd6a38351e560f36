-- uses: checked_days, history_days
SELECT *,
    sum(alerted_tables) OVER one_week / nullif(sum(checked_tables) OVER one_week, 0) AS rate_7d,
    sum(alerted_tables) OVER four_weeks / nullif(sum(checked_tables) OVER four_weeks, 0) AS rate_28d
FROM (
    SELECT schema_name, check_day, count(tbl_name) AS checked_tables,
        count(alert_status) AS alerted_tables
    FROM (SELECT * FROM (SELECT DISTINCT schema_name FROM checked_days), history_days)
    LEFT JOIN checked_days USING (schema_name, check_day)
    GROUP BY ALL
)
WINDOW one_week AS (PARTITION BY schema_name ORDER BY check_day ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY schema_name ORDER BY check_day ROWS 27 PRECEDING)
