WITH months AS (
    SELECT file_start_date AS file_month FROM staged
    UNION SELECT max(file_end_date) FROM staged HAVING count(file_end_date) > 0
), kept AS (
    SELECT 'raw' AS kept_in, * FROM staged UNION ALL BY NAME SELECT 'fact' AS kept_in, * FROM fact
)
SELECT table_name, file_month, count(source_file) AS row_count, count(DISTINCT source_file) AS file_count,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup, sum(total_amount) AS total_amount
FROM (SELECT unnest(['raw', 'fact']) AS table_name, file_month FROM months)
LEFT JOIN kept ON kept_in = table_name AND file_start_date IS NOT DISTINCT FROM file_month
GROUP BY ALL
