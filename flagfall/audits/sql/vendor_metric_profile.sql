SELECT vendor_id, count(*) AS trip_count,
       count(*) FILTER (dropoff_datetime = pickup_datetime) AS zero_duration_trips,
       count(*) FILTER (tip_amount = 0) AS zero_tip_trips, avg(fare_amount) AS avg_fare,
       zero_duration_trips = trip_count AS duration_always_zero, zero_tip_trips = trip_count AS tip_always_zero
FROM fact
GROUP BY vendor_id
