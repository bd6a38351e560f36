-- uses: schedule_items
-- The values that each field of a five-field schedule admits.
SELECT schedule,
    coalesce(list(value ORDER BY value) FILTER (field = 1 AND admitted), []) AS minutes,
    coalesce(list(value ORDER BY value) FILTER (field = 2 AND admitted), []) AS hours,
    coalesce(list(value ORDER BY value) FILTER (field = 3 AND admitted), []) AS days,
    coalesce(list(value ORDER BY value) FILTER (field = 4 AND admitted), []) AS months,
    coalesce(list(value ORDER BY value) FILTER (field = 5 AND admitted), []) AS weekdays
FROM (
    SELECT schedule, field, CAST(value AS INT) AS value,
        bool_or(value BETWEEN low AND high) AS admitted
    FROM (SELECT *, unnest(generate_series(lowest, highest)) AS value FROM schedule_items)
    GROUP BY ALL
)
GROUP BY schedule
