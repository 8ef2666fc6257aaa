WITH records AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (_ingested_at, _source_file))) AS record,
           _ingested_at, _source_file, total_amount
    FROM raw_trips
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record ORDER BY _ingested_at, _source_file) = 1 AS is_original
    FROM records
)
SELECT _source_file AS source_file, count(*) AS row_count, count(DISTINCT record) AS distinct_records,
       row_count - distinct_records AS repeats_within_file,
       distinct_records - count(*) FILTER (is_original) AS records_from_elsewhere,
       round(coalesce(sum(total_amount) FILTER (NOT is_original), 0), 2) AS repeated_amount
FROM ranked
GROUP BY _source_file
