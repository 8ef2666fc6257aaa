SELECT pu_borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM fact_after_load
GROUP BY ALL
