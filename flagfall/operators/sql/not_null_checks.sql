WITH models AS (
    SELECT 'staging' AS model, count(*) AS checked_rows,
           count(COLUMNS(['vendor_id', 'pickup_datetime', 'dropoff_datetime', 'trip_distance',
                          'payment_type', 'fare_amount', 'total_amount']))
    FROM staged
    UNION ALL BY NAME
    SELECT 'valid' AS model, count(*) AS checked_rows, count(COLUMNS(['pickup_datetime', 'dropoff_datetime']))
    FROM judged WHERE plausible
)
SELECT model, column_name, checked_rows, checked_rows - filled AS null_rows, checked_rows = filled AS passed
FROM (UNPIVOT models ON COLUMNS(* EXCLUDE (model, checked_rows)) INTO NAME column_name VALUE filled)
