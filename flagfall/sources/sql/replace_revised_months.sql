WITH loaded AS (
    SELECT _source_file, count(*) AS n, max(_ingested_at) AS loaded_at, sum(total_amount) AS amount
    FROM raw_trips GROUP BY ALL
), delivered AS (
    SELECT _source_file, count(*) AS n, sum(total_amount) AS amount FROM offered GROUP BY ALL
)
SELECT _source_file AS source_file,
       CASE WHEN delivered.n IS NULL THEN 'kept' WHEN loaded.n IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(loaded.n, 0) AS rows_before,
       coalesce(delivered.n, loaded.n) AS rows_after,
       if(delivered.n IS NULL, loaded_at, TIMESTAMP '2026-10-01 06:00:00') AS last_ingested_at,
       if(delivered.n IS NULL, loaded.amount, delivered.amount) AS total_amount
FROM loaded FULL JOIN delivered USING (_source_file)
