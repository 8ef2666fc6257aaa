SELECT vendor_id, vendor_name, vendor_name IS NULL AS added, count(pickup_datetime) AS trip_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       sum(total_amount) AS total_revenue
FROM vendor_lookup FULL JOIN fact USING (vendor_id)
WHERE vendor_id IS NOT NULL
GROUP BY ALL
