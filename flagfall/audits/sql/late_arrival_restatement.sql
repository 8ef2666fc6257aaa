SELECT pickup_month, file_start_date AS file_month,
       CAST(date_diff('month', pickup_month, file_start_date) AS INTEGER) AS lag_months,
       count(*) AS trip_count,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS trips_so_far,
       round(coalesce(sum(sum(total_amount)) OVER so_far, 0), 2) AS revenue_so_far,
       sum(count(*)) OVER so_far / sum(count(*)) OVER (PARTITION BY pickup_month) AS completeness
FROM trips
WHERE file_start_date IS NOT NULL
GROUP BY pickup_month, file_start_date
WINDOW so_far AS (PARTITION BY pickup_month ORDER BY file_start_date)
