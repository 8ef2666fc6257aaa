WITH matched AS (
    SELECT pu_location_id, do_location_id, p.locationid IS NULL AS no_pickup, d.locationid IS NULL AS no_dropoff
    FROM judged
    LEFT JOIN zone_lookup p ON p.locationid = pu_location_id
    LEFT JOIN zone_lookup d ON d.locationid = do_location_id
    WHERE plausible
)
SELECT *, (SELECT count(*) FROM matched) AS valid_rows, (SELECT count(*) FROM fact) AS fact_rows
FROM (
    SELECT 'pickup' AS role, pu_location_id AS location_id, count(*) AS lost_trips
    FROM matched WHERE no_pickup GROUP BY pu_location_id
    UNION ALL SELECT 'dropoff', do_location_id, count(*) FROM matched WHERE no_dropoff GROUP BY do_location_id
    UNION ALL SELECT 'either', NULL, count(*) FROM matched WHERE no_pickup OR no_dropoff
)
