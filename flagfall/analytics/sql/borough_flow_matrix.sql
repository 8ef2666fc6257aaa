SELECT pu_borough, do_borough, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(date_diff('minute', pickup_datetime, dropoff_datetime)) AS avg_trip_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS origin_share
FROM fact
GROUP BY pu_borough, do_borough
