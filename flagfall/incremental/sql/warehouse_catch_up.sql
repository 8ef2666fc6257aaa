WITH zones AS (
    SELECT run_date, locationid, borough
    FROM zone_lookup, unnest([DATE '2026-10-01', DATE '2026-12-01', DATE '2027-01-31']) runs(run_date)
    WHERE run_date = DATE '2027-01-31' OR locationid < (SELECT max(locationid) FROM zone_lookup)
), rebuilt AS (
    SELECT t.*, p.run_date, p.borough AS pu_borough
    FROM staged t
    JOIN zones p ON p.locationid = pu_location_id
    JOIN zones d ON d.locationid = do_location_id AND d.run_date = p.run_date
    WHERE pickup_datetime BETWEEN TIMESTAMP '2020-01-01' AND dropoff_datetime
      AND pickup_datetime < p.run_date + INTERVAL 1 MONTH
)
SELECT run_date, 'revenue' AS mart, pu_borough, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(NULL AS BIGINT) AS vendor_id, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM rebuilt GROUP BY ALL
UNION ALL BY NAME
SELECT run_date, 'vendor' AS mart, vendor_id, count(*) AS trip_count,
       avg(date_diff('minute', pickup_datetime, dropoff_datetime)) AS avg_trip_minutes,
       avg(tip_amount / nullif(fare_amount, 0) * 100) AS avg_tip_percentage
FROM rebuilt SEMI JOIN vendor_lookup USING (vendor_id) GROUP BY ALL
