SELECT DATE '2026-10-01' AS run_date, check_name, source_file, ingested_at,
       judged.* EXCLUDE (source_file, ingested_at, file_start_date, file_end_date, plausible)
FROM judged, LATERAL (VALUES
    ('not_null_vendor_id', vendor_id IS NULL), ('not_null_pickup_datetime', pickup_datetime IS NULL),
    ('not_null_dropoff_datetime', dropoff_datetime IS NULL), ('not_null_trip_distance', trip_distance IS NULL),
    ('not_null_payment_type', payment_type IS NULL), ('not_null_fare_amount', fare_amount IS NULL),
    ('not_null_total_amount', total_amount IS NULL), ('split', plausible IS NULL)
) checks(check_name, fails)
WHERE fails
