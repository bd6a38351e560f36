-- uses: schedule_texts
-- One row per item of a five-field schedule. Its ends are null unless it is well formed.
SELECT schedule, field, lowest, highest,
    CASE WHEN text = '*' THEN lowest
        WHEN regexp_full_match(item, '\d+(-\d+)?') THEN CAST(split(item, '-')[1] AS HUGEINT)
    END AS low,
    CASE WHEN text = '*' THEN highest
        WHEN regexp_full_match(item, '\d+(-\d+)?') THEN CAST(split(item, '-')[-1] AS HUGEINT)
    END AS high
FROM (
    SELECT *, unnest(split(text, ',')) AS item
    FROM (
        SELECT schedule, unnest(fields) AS text, unnest([1, 2, 3, 4, 5]) AS field,
            unnest([0, 0, 1, 1, 0]) AS lowest, unnest([59, 23, 31, 12, 6]) AS highest
        FROM schedule_texts
        WHERE len(fields) = 5
    )
)
