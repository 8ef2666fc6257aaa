SELECT if(pickup_date < '2025-01-05', 'before', 'after') AS period,
       'Core' IN (pu_service, do_service) AS touches_core, pickup_hour, count(*) AS trip_count,
       count(*) FILTER (cbd_congestion_fee > 0) AS charged_trips,
       round(coalesce(sum(cbd_congestion_fee), 0), 2) AS fee_total,
       sum(trip_distance) FILTER (measurable) / sum(seconds / 3600) FILTER (measurable) AS avg_mph
FROM (SELECT *, trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800 AS measurable FROM trips)
GROUP BY ALL
