SELECT location_id, direction, hour_of_day, zone_name, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, sum(airport_fee) AS airport_fees
FROM (
    SELECT pu_location_id AS location_id, 'from' AS direction, pickup_hour AS hour_of_day, pu_zone AS zone_name,
           total_amount, airport_fee
    FROM trips WHERE pu_service = 'Airport'
    UNION ALL
    SELECT do_location_id, 'to', dropoff_hour, do_zone, total_amount, airport_fee
    FROM trips WHERE do_service = 'Airport'
)
GROUP BY ALL
