SELECT 'stg_trips' AS name, 'staging' AS layer, 'view' AS kind, count(*) AS row_count, sum(total_amount) AS total_amount
FROM staged
UNION ALL SELECT 'zone_lookup', 'staging', 'table', count(*), NULL FROM zone_lookup
UNION ALL SELECT 'vendor_lookup', 'staging', 'table', count(*), NULL FROM vendor_lookup
UNION ALL SELECT 'int_trips_valid', 'intermediate', 'view', count(*), sum(total_amount) FROM judged WHERE plausible
UNION ALL SELECT 'int_trips_quarantined', 'intermediate', 'view', count(*), sum(total_amount)
          FROM judged WHERE NOT plausible
UNION ALL SELECT 'dim_zones', 'marts', 'table', count(*), NULL FROM zone_lookup
UNION ALL SELECT 'dim_vendors', 'marts', 'table', count(*), NULL FROM vendor_lookup
UNION ALL SELECT 'fct_trips', 'marts', 'table', count(*), sum(total_amount) FROM fact
UNION ALL SELECT 'mart_revenue_by_borough_hour', 'marts', 'table', count(DISTINCT (pu_borough, pickup_hour)),
                 sum(total_amount) FROM trips
UNION ALL SELECT 'mart_vendor_performance', 'marts', 'table', count(*), NULL
          FROM vendor_lookup SEMI JOIN fact USING (vendor_id)
