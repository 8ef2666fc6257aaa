WITH numbered AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
           total_amount < 0 AS is_reversal, abs(total_amount) AS amount,
           row_number() OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime,
                                           pu_location_id, do_location_id, total_amount) AS copy_no
    FROM staged
)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS reversals,
       count(paired) AS matched, count(*) - count(paired) AS unmatched,
       sum(if(paired, amount, 0)) AS matched_amount, sum(if(paired, 0, amount)) AS unmatched_amount
FROM (SELECT * FROM numbered WHERE is_reversal)
LEFT JOIN (SELECT *, true AS paired FROM numbered WHERE NOT is_reversal)
    USING (vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, amount, copy_no)
GROUP BY pickup_month
