SELECT vendor_id, vendor_name, count(*) AS trip_count,
       avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_trip_minutes,
       avg(tip_amount / fare_amount * 100) FILTER (fare_amount <> 0) AS avg_tip_percentage
FROM fact_after_load JOIN vendor_lookup ON vendor_id = vendorid
GROUP BY ALL
