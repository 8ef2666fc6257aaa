SELECT vendor_id, payment_type, vendor_name, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS vendor_share,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       avg(tip_amount / fare_amount * 100) FILTER (fare_amount <> 0) AS avg_tip_percentage,
       100 * sum(tip_amount) FILTER (fare_amount > 0)
           / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS pooled_tip_percentage
FROM fact JOIN vendor_lookup USING (vendor_id)
GROUP BY vendor_id, payment_type, vendor_name
