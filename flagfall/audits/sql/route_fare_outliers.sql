SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, trip_distance, fare_amount,
       route_trips, median_fare, if(fare_amount > median_fare, 'high', 'low') AS direction
FROM fact
JOIN (
    SELECT pu_location_id, do_location_id, count(*) AS route_trips,
           list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare
    FROM fact WHERE fare_amount > 0 GROUP BY ALL
) USING (pu_location_id, do_location_id)
WHERE route_trips >= 5 AND fare_amount > 0 AND fare_amount NOT BETWEEN median_fare / 2 AND median_fare * 2
