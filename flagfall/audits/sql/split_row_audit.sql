SELECT source_file, count(*) AS staged_rows, count(*) FILTER (plausible) AS valid_rows,
       count(*) FILTER (NOT plausible) AS quarantined_rows, count(*) FILTER (plausible IS NULL) AS lost_rows,
       CAST(0 AS BIGINT) AS surplus_rows
FROM judged
GROUP BY source_file
