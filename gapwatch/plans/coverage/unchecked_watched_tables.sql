-- uses: history_days, watched
WITH due AS (
    SELECT *
    FROM (SELECT DISTINCT tbl_name FROM list_rows),
        (SELECT * FROM history_days SEMI JOIN watched USING (check_day))
)
SELECT skipped.tbl_name, skipped.check_day, w.check_time AS last_check_time,
    CAST(skipped.check_day - w.check_day AS INT) AS days_unchecked
FROM (SELECT * FROM due ANTI JOIN watched USING (tbl_name, check_day)) skipped
ASOF LEFT JOIN watched w
    ON w.tbl_name = skipped.tbl_name AND CAST(skipped.check_day AS TIMESTAMP) > w.check_time
