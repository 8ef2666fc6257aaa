WITH calendar AS (
    SELECT pu_borough,
           CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM trips GROUP BY pu_borough
), days AS (
    SELECT pu_borough, pickup_date, count(pickup_datetime) AS trip_count
    FROM calendar LEFT JOIN trips USING (pu_borough, pickup_date) GROUP BY ALL
)
SELECT today.*, avg(earlier.trip_count) AS baseline_mean, stddev_samp(earlier.trip_count) AS baseline_sd,
       if(today.trip_count > baseline_mean, 'spike', 'drop') AS direction
FROM days today
JOIN days earlier ON earlier.pu_borough = today.pu_borough
                 AND today.pickup_date - earlier.pickup_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY today.pu_borough, today.pickup_date, today.trip_count
-- The margin keeps floating-point noise from tipping a count that lies exactly on the threshold.
HAVING count(*) = 8 AND baseline_sd > 0 AND abs(today.trip_count - baseline_mean) > 3 * baseline_sd + 1e-9
