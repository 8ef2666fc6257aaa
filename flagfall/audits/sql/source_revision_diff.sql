WITH loaded AS (
    SELECT * EXCLUDE (_ingested_at) FROM raw_trips
), unchanged AS (
    SELECT _source_file, count(*) AS n
    FROM (SELECT * FROM loaded INTERSECT ALL SELECT * EXCLUDE (file_month) FROM offered)
    GROUP BY ALL
)
SELECT file_month, old.n AS loaded_rows, new.n AS source_rows, coalesce(unchanged.n, 0) AS unchanged_rows,
       loaded_rows - unchanged_rows AS removed_rows, source_rows - unchanged_rows AS added_rows,
       old.amount AS loaded_amount, new.amount AS source_amount
FROM (SELECT _source_file, count(*) AS n, sum(total_amount) AS amount FROM loaded GROUP BY ALL) old
JOIN (SELECT _source_file, file_month, count(*) AS n, sum(total_amount) AS amount FROM offered GROUP BY ALL) new
    USING (_source_file)
LEFT JOIN unchanged USING (_source_file)
