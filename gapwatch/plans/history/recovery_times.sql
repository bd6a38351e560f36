-- uses: episodes
SELECT schema_name, outages, outages - n AS open_outages, list_avg(durations) AS mean_seconds,
    durations[(n + 1) // 2] AS median_seconds, durations[(9 * n + 9) // 10] AS p90_seconds,
    durations[n] AS max_seconds
FROM (
    SELECT schema_name, count(*) AS outages, count(duration_seconds) AS n,
        list(duration_seconds ORDER BY duration_seconds NULLS LAST) AS durations
    FROM episodes
    WHERE unexpected
    GROUP BY schema_name
)
