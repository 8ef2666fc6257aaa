WITH calendar AS (
    SELECT pu_borough,
           CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM trips GROUP BY pu_borough
), days AS (
    SELECT pu_borough, pickup_date, count(pickup_datetime) AS trip_count
    FROM calendar LEFT JOIN trips USING (pu_borough, pickup_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, avg(trip_count) OVER week, NULL) AS avg_7d,
       if(count(*) OVER four_weeks = 28, avg(trip_count) OVER four_weeks, NULL) AS avg_28d
FROM days
WINDOW week AS (PARTITION BY pu_borough ORDER BY pickup_date ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY pu_borough ORDER BY pickup_date ROWS 27 PRECEDING)
