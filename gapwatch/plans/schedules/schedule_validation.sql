-- uses: list_rows, schedule_values
WITH sized AS (
    SELECT schedule, [len(minutes), len(hours), len(days), len(months), len(weekdays)] AS sizes
    FROM schedule_values
), problems AS (
    SELECT schedule, 'field_count' AS problem FROM schedule_texts WHERE len(fields) <> 5
    UNION SELECT schedule, 'bad_item' FROM schedule_items WHERE low IS NULL
    UNION SELECT schedule, 'reversed_range' FROM schedule_items WHERE low > high
    UNION SELECT schedule, 'out_of_range' FROM schedule_items
        WHERE least(low, high) < lowest OR greatest(low, high) > highest
    UNION SELECT schedule, 'never' FROM sized WHERE list_contains(sizes, 0)
    UNION SELECT schedule, 'always' FROM sized WHERE sizes = [60, 24, 31, 12, 7]
)
SELECT tbl_name, schedule, problem FROM list_rows JOIN problems ON schedule = listed_schedule
UNION
SELECT tbl_name, one.listed_schedule, 'conflict'
FROM list_rows one JOIN list_rows other USING (tbl_name)
WHERE one.listed_schedule IS NOT NULL AND one.listed_schedule IS DISTINCT FROM other.listed_schedule
