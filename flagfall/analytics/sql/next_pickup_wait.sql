SELECT location_id, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS matched,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT arrival.do_location_id AS location_id,
           (epoch_us(departure.pickup_datetime) - epoch_us(arrival.dropoff_datetime)) / 1e6 AS wait
    FROM fact arrival
    ASOF LEFT JOIN fact departure
        ON departure.pu_location_id = arrival.do_location_id AND arrival.dropoff_datetime < departure.pickup_datetime
)
GROUP BY ALL
