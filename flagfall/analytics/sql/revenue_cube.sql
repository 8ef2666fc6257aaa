SELECT pickup_month, pu_borough, pickup_hour, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips
GROUP BY CUBE (pickup_month, pu_borough, pickup_hour)
HAVING count(*) > 0
