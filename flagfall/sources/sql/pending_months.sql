SELECT CAST(month AS DATE) AS file_month,
       CAST(month + INTERVAL 3 MONTH AS DATE) AS due_date,
       strftime(month, 'raw/yellow_tripdata/%Y/%m/yellow_tripdata_%Y-%m.parquet') AS landing_path
FROM generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) due(month)
ANTI JOIN staged ON file_start_date = month
