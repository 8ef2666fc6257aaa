WITH old AS (
    SELECT * FROM offered SEMI JOIN source_trips_old USING (file_month)
), new AS (
    SELECT * FROM source_trips_new JOIN (SELECT DISTINCT file_month, _source_file FROM offered) USING (file_month)
)
SELECT _source_file AS source_file, unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']) AS field,
       'retyped' AS change, 'bigint' AS delivered_type, 'timestamp_ntz' AS raw_type,
       unnest([count(tpep_pickup_datetime), count(tpep_dropoff_datetime)]) AS filled_rows
FROM old GROUP BY _source_file
UNION ALL
SELECT DISTINCT _source_file, 'cbd_congestion_fee', 'missing', NULL, 'double', 0 FROM old
UNION ALL
SELECT _source_file, unnest(['passenger_count', 'ratecodeid', 'payment_type']), 'retyped', 'bigint', 'double',
       unnest([count(passenger_count), count(ratecodeid), count(payment_type)])
FROM new GROUP BY _source_file
UNION ALL
SELECT _source_file, 'device_note', 'unknown', 'string', NULL, count(device_note) FROM new GROUP BY _source_file
