SELECT rule, vendor_id, count(*) AS trip_count,
       sum(greatest(amount, 0)) AS charged, sum(greatest(-amount, 0)) AS refunded
FROM (
    SELECT 'airport_fee_elsewhere' AS rule, vendor_id, airport_fee AS amount FROM trips WHERE pu_service <> 'Airport'
    UNION ALL SELECT 'cbd_fee_too_early', vendor_id, cbd_congestion_fee FROM trips WHERE pickup_date < '2025-01-05'
    UNION ALL SELECT 'cash_tip', vendor_id, tip_amount FROM trips WHERE payment_type = 2
)
WHERE amount <> 0
GROUP BY ALL
