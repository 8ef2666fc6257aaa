WITH events AS (
    SELECT unnest([pickup_datetime, dropoff_datetime, CAST(pickup_date AS TIMESTAMP)]) AS moment,
           unnest([1, -1, 0]) AS change
    FROM trips WHERE seconds > 0
), timeline AS (
    SELECT moment, count(*) FILTER (change = 1) AS started, sum(sum(change)) OVER (ORDER BY moment) AS under_way
    FROM events GROUP BY moment
)
SELECT CAST(moment AS DATE) AS trip_date, CAST(sum(started) AS BIGINT) AS started_trips,
       CAST(max(under_way) AS BIGINT) AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM timeline
GROUP BY trip_date
HAVING started_trips > 0
