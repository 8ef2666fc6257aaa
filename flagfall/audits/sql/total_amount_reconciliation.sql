WITH gaps AS (
    SELECT vendor_id, payment_type,
           round(total_amount - coalesce(list_sum([fare_amount, extra_charges, mta_tax, tip_amount, tolls_amount,
               improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee]), 0), 2) AS gap
    FROM staged
    WHERE total_amount IS NOT NULL
)
SELECT vendor_id, payment_type, count(*) AS checked_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       sum(greatest(gap, 0)) AS over_amount, sum(greatest(-gap, 0)) AS under_amount
FROM gaps
GROUP BY ALL
