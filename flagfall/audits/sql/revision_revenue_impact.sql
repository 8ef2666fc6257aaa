SELECT borough AS pu_borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(sum(sign) AS BIGINT) AS trip_change, round(coalesce(sum(sign * total_amount), 0), 2) AS revenue_change
FROM (
    SELECT *, 1 AS sign FROM offered
    UNION ALL BY NAME
    SELECT *, -1 AS sign FROM raw_trips SEMI JOIN offered USING (_source_file)
)
JOIN zone_lookup ON locationid = pulocationid
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2020-01-01' AND tpep_dropoff_datetime
  AND tpep_pickup_datetime < TIMESTAMP '2026-11-01'
  AND dolocationid IN (SELECT locationid FROM zone_lookup)
GROUP BY pu_borough, pickup_hour
HAVING trip_change <> 0 OR revenue_change <> 0
