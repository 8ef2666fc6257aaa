SELECT source_file, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, total_amount
FROM staged
WHERE pickup_datetime BETWEEN TIMESTAMP '2026-11-01' AND dropoff_datetime
  AND pickup_datetime < TIMESTAMP '2027-02-28'
