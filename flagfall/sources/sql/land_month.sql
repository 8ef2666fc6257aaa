WITH requested AS (
    SELECT file_month, count(*) AS landed_rows FROM offered GROUP BY ALL
    UNION ALL
    SELECT CAST(max(file_month) + INTERVAL 1 MONTH AS DATE), 0 FROM offered HAVING count(*) > 0
)
SELECT attempt, file_month,
       CASE WHEN landed_rows = 0 THEN 'failed' WHEN attempt = 1 THEN 'landed' ELSE 'skipped' END AS status,
       CASE status WHEN 'landed' THEN 0 WHEN 'skipped' THEN 99 ELSE 1 END AS exit_code,
       strftime(file_month, 'raw/yellow_tripdata/%Y/%m/') AS folder,
       landed_rows
FROM (SELECT *, unnest([1, 2]) AS attempt FROM requested)
