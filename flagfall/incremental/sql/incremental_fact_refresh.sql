SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       count(*) FILTER (NOT is_new) AS trips_before, count(*) FILTER (is_new) AS trips_added,
       count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM fact_after_load
GROUP BY ALL
