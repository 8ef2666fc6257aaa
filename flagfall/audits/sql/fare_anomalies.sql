SELECT source_file, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, fare_amount, total_amount,
       (fare_amount < 0) IS TRUE AS negative_fare,
       (trip_distance = 0 AND fare_amount <> 0) IS TRUE AS zero_distance_fare
FROM staged
WHERE negative_fare OR zero_distance_fare
