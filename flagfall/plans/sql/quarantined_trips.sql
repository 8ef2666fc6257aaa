SELECT * FROM staged
WHERE dropoff_datetime < pickup_datetime
   OR pickup_datetime < TIMESTAMP '2020-01-01'
   OR pickup_datetime >= TIMESTAMP '2026-11-01'
