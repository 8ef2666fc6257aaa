WITH readings AS (
    SELECT file_month, unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']) AS column_name,
           unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS ticks,
           epoch(TIMESTAMP '2000-01-01') AS earliest, epoch(TIMESTAMP '2099-12-31 23:59:59') AS latest
    FROM source_trips_old
)
SELECT file_month, column_name,
       CASE WHEN ticks IS NULL THEN 'missing'
            WHEN ticks BETWEEN earliest AND latest THEN 'seconds'
            WHEN ticks // 1000 BETWEEN earliest AND latest THEN 'milliseconds'
            WHEN ticks // 1000000 BETWEEN earliest AND latest THEN 'microseconds'
            WHEN ticks // 1000000000 BETWEEN earliest AND latest THEN 'nanoseconds'
            ELSE 'none' END AS unit,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS share
FROM readings
GROUP BY file_month, column_name, unit
