WITH everything AS (
    SELECT file_start_date AS file_month, 'present' AS status, pickup_datetime, dropoff_datetime,
           pu_location_id, do_location_id, total_amount
    FROM staged
    UNION ALL
    SELECT file_month, 'loaded', tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
    FROM offered ANTI JOIN staged ON file_start_date = file_month
), marked AS (
    SELECT *, pickup_datetime BETWEEN TIMESTAMP '2020-01-01' AND dropoff_datetime
              AND pickup_datetime < TIMESTAMP '2026-11-01'
              AND pu_location_id IN (SELECT locationid FROM zone_lookup)
              AND do_location_id IN (SELECT locationid FROM zone_lookup) AS in_fact
    FROM everything
)
SELECT CAST(month AS DATE) AS file_month, coalesce(min(status), 'unavailable') AS status,
       count(marked.status) AS raw_rows, count(*) FILTER (in_fact) AS fact_rows,
       coalesce(sum(total_amount) FILTER (in_fact), 0) AS total_revenue
FROM generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) due(month)
LEFT JOIN marked ON marked.file_month = month
GROUP BY month
