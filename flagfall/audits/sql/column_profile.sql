SELECT _source_file AS source_file, column_name, count(*) AS row_count,
       count(*) FILTER (reading IS NULL) AS null_count, count(*) FILTER (reading = 0) AS zero_count,
       count(*) FILTER (reading < 0) AS negative_count, count(DISTINCT reading) AS distinct_count,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM raw_trips UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
    passenger_count, trip_distance, ratecodeid, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee))
GROUP BY ALL
