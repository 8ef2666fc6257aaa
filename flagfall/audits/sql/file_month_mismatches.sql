SELECT source_file, file_start_date AS file_month, count(*) AS row_count,
       count(*) FILTER (pickup_datetime < file_start_date) AS before_month,
       count(*) FILTER (pickup_datetime >= file_end_date) AS after_month,
       before_month + after_month AS mismatched_rows
FROM staged
WHERE file_start_date IS NOT NULL
GROUP BY source_file, file_start_date
