WITH counted AS (
    SELECT locationid AS location_id, CAST(clock_hour AS INTEGER) AS hour_of_day,
           (SELECT count(*) FROM trips WHERE pu_location_id = locationid AND pickup_hour = clock_hour) AS pickups,
           (SELECT count(*) FROM trips WHERE do_location_id = locationid AND dropoff_hour = clock_hour) AS dropoffs
    FROM (SELECT locationid, unnest(range(24)) AS clock_hour FROM zone_lookup)
)
SELECT *, dropoffs - pickups AS net_inflow,
       CAST(sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour_of_day) AS BIGINT) AS running_net
FROM counted
