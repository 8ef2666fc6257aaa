WITH sightings AS (
    SELECT source_file, loaded_at, NULL AS ingested_at FROM load_history
    UNION ALL SELECT source_file, NULL, ingested_at FROM staged
), files AS (
    SELECT source_file, CAST(coalesce(min(loaded_at), min(ingested_at)) AS DATE) AS loaded_on,
           TRY_CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS file_month
    FROM sightings GROUP BY source_file
)
SELECT source_file, file_month, CAST(file_month + INTERVAL 3 MONTH AS DATE) AS due_date, loaded_on,
       CAST(loaded_on - due_date AS INTEGER) AS days_late, days_late > 14 AS overdue,
       count(pickup_datetime) AS trip_count,
       avg(date_diff('day', pickup_datetime, loaded_on)) AS avg_age_days,
       CAST(max(date_diff('day', pickup_datetime, loaded_on)) AS INTEGER) AS max_age_days
FROM files LEFT JOIN (SELECT * FROM judged WHERE plausible) USING (source_file)
WHERE file_month IS NOT NULL
GROUP BY source_file, file_month, loaded_on
