-- The relations that every plain SQL statement may use, as of the run date 2026-10-01.
WITH staged AS (
    SELECT * RENAME (
               vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
               tpep_dropoff_datetime AS dropoff_datetime, ratecodeid AS rate_code_id,
               pulocationid AS pu_location_id, dolocationid AS do_location_id, extra AS extra_charges,
               _ingested_at AS ingested_at, _source_file AS source_file),
           TRY_CAST(regexp_extract(_source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE)
               AS file_start_date,
           CAST(file_start_date + INTERVAL 1 MONTH AS DATE) AS file_end_date
    FROM raw_trips
), judged AS (
    SELECT *, pickup_datetime <= dropoff_datetime
              AND pickup_datetime >= TIMESTAMP '2020-01-01'
              AND pickup_datetime < TIMESTAMP '2026-11-01' AS plausible
    FROM staged
), fact AS (
    SELECT t.* EXCLUDE (plausible), p.borough AS pu_borough, p.zone AS pu_zone,
           d.borough AS do_borough, d.zone AS do_zone
    FROM judged t
    JOIN zone_lookup p ON p.locationid = t.pu_location_id
    JOIN zone_lookup d ON d.locationid = t.do_location_id
    WHERE plausible
), trips AS (
    -- The fact with what the analyses derive from it.
    SELECT t.*, p.service_zone AS pu_service, d.service_zone AS do_service,
           CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           CAST(pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds
    FROM fact t
    JOIN zone_lookup p ON p.locationid = t.pu_location_id
    JOIN zone_lookup d ON d.locationid = t.do_location_id
), offered AS (
    -- The publisher's rows in the raw layout, with the path at which each month lands.
    SELECT *, strftime(file_month, 'raw/yellow_tripdata/%Y/%m/yellow_tripdata_%Y-%m.parquet') AS _source_file
    FROM (
        SELECT * REPLACE (make_timestamp(tpep_pickup_datetime) AS tpep_pickup_datetime,
                          make_timestamp(tpep_dropoff_datetime) AS tpep_dropoff_datetime)
        FROM source_trips_old
        UNION ALL BY NAME
        SELECT * EXCLUDE (device_note) FROM source_trips_new
    )
), raw_after_load AS (
    -- The raw table once the offered months that its history lacks are loaded.
    SELECT *, false AS is_new FROM raw_trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_month), TIMESTAMP '2026-10-01 06:00:00' AS _ingested_at, true AS is_new
    FROM offered
    WHERE _source_file NOT IN (SELECT source_file FROM load_history)
), fact_after_load AS (
    SELECT t.*, p.borough AS pu_borough
    FROM raw_after_load t
    JOIN zone_lookup p ON p.locationid = t.pulocationid
    JOIN zone_lookup d ON d.locationid = t.dolocationid
    WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2020-01-01' AND tpep_dropoff_datetime
      AND tpep_pickup_datetime < TIMESTAMP '2026-11-01'
)
