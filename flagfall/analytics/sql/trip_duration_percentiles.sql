SELECT pu_borough, do_borough, trip_count,
       sorted[(trip_count * 50 + 99) // 100] AS p50_seconds,
       sorted[(trip_count * 90 + 99) // 100] AS p90_seconds,
       sorted[(trip_count * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT pu_borough, do_borough, count(*) AS trip_count, list_sort(list(seconds)) AS sorted
    FROM trips WHERE seconds > 0 GROUP BY ALL
)
