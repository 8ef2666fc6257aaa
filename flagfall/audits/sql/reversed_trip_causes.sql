WITH repairs AS (
    SELECT *, epoch_us(pickup_datetime) - epoch_us(dropoff_datetime) AS behind,
           behind < 3.6e9 AND trip_distance * 3.6e9 / (3.6e9 - behind) BETWEEN 4 AND 40 AS hour_fits,
           trip_distance * 3.6e9 / behind BETWEEN 4 AND 40 AS swap_fits
    FROM staged
    WHERE dropoff_datetime < pickup_datetime
)
SELECT source_file, vendor_id,
       CASE WHEN hour_fits AND swap_fits THEN 'either' WHEN hour_fits THEN 'hour_behind'
            WHEN swap_fits THEN 'swapped' ELSE 'unexplained' END AS cause,
       count(*) AS row_count, sum(total_amount) AS total_amount
FROM repairs
GROUP BY ALL
