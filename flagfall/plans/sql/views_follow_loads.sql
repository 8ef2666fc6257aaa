WITH revised AS (
    SELECT * FROM offered WHERE _source_file IN (SELECT source_file FROM load_history)
), phases AS (
    SELECT 'start' AS phase, * FROM raw_trips
    UNION ALL BY NAME SELECT 'load' AS phase, * FROM raw_after_load
    UNION ALL BY NAME SELECT 'revise' AS phase, * FROM raw_after_load ANTI JOIN revised USING (_source_file)
    UNION ALL BY NAME SELECT 'revise' AS phase, * FROM revised
    UNION ALL BY NAME SELECT 'reload' AS phase, * FROM offered
), shown AS (
    SELECT *, unnest(['stg_trips',
                      CASE tpep_pickup_datetime BETWEEN TIMESTAMP '2020-01-01' AND tpep_dropoff_datetime
                           AND tpep_pickup_datetime < TIMESTAMP '2026-11-01'
                      WHEN true THEN 'int_trips_valid' WHEN false THEN 'int_trips_quarantined' END]) AS view_name
    FROM phases
), asked AS (
    SELECT phase, unnest(['stg_trips', 'int_trips_valid', 'int_trips_quarantined']) AS view_name
    FROM unnest(['start', 'load', 'revise', 'reload']) names(phase)
)
SELECT phase, view_name, count(_source_file) AS row_count, count(DISTINCT _source_file) AS file_count,
       max(tpep_pickup_datetime) AS max_pickup, sum(total_amount) AS total_amount
FROM asked LEFT JOIN shown USING (phase, view_name)
GROUP BY ALL
