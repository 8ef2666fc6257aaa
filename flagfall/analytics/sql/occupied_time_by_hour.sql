WITH spanned AS (
    SELECT pu_borough, pickup_datetime, dropoff_datetime, total_amount, seconds,
           unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
    FROM trips WHERE seconds > 0 AND total_amount > 0
), pieces AS (
    SELECT *, (epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(pickup_datetime, hour_start))) / 1e6 AS piece_seconds
    FROM spanned
)
SELECT pu_borough, CAST(hour(hour_start) AS INTEGER) AS hour_of_day, sum(piece_seconds) / 3600 AS occupied_hours,
       sum(total_amount * piece_seconds / seconds) AS revenue, revenue / occupied_hours AS revenue_per_hour
FROM pieces
GROUP BY pu_borough, hour_of_day
