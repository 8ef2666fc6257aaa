SELECT pickup_month,
       CAST(row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pu_location_id, do_location_id)
            AS INTEGER) AS route_rank,
       pu_location_id, do_location_id, pu_zone, do_zone, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips
GROUP BY pickup_month, pu_location_id, do_location_id, pu_zone, do_zone
QUALIFY route_rank <= 10
