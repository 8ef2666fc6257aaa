SELECT column_name, bad_number, bad_text, count(*) AS row_count, count(DISTINCT _source_file) AS file_count
FROM (
    SELECT 'ratecodeid' AS column_name, ratecodeid AS bad_number, NULL AS bad_text, _source_file
    FROM raw_trips WHERE ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)
    UNION ALL
    SELECT 'payment_type', payment_type, NULL, _source_file
    FROM raw_trips WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)
    UNION ALL
    SELECT 'store_and_fwd_flag', NULL, store_and_fwd_flag, _source_file
    FROM raw_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY ALL
