WITH fates AS (
    SELECT source_file, total_amount,
           CASE WHEN NOT plausible THEN 'quarantined'
                WHEN plausible IS NULL THEN 'undecided'
                WHEN p.locationid IS NULL OR d.locationid IS NULL THEN 'unknown_zone'
                WHEN vendor_name IS NULL THEN 'unknown_vendor'
                ELSE 'complete' END AS fate
    FROM judged
    LEFT JOIN zone_lookup p ON p.locationid = pu_location_id
    LEFT JOIN zone_lookup d ON d.locationid = do_location_id
    LEFT JOIN vendor_lookup USING (vendor_id)
)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
       count(*) FILTER (fate = 'undecided') AS undecided_rows,
       count(*) FILTER (fate = 'unknown_zone') AS unknown_zone_rows,
       count(*) FILTER (fate = 'unknown_vendor') AS unknown_vendor_rows,
       count(*) FILTER (fate = 'complete') AS complete_rows,
       coalesce(sum(total_amount), 0) AS raw_revenue,
       coalesce(sum(total_amount) FILTER (fate IN ('unknown_vendor', 'complete')), 0) AS fact_revenue
FROM fates
GROUP BY source_file
