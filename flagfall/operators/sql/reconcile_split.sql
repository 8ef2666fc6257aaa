SELECT count(*) AS staging_rows,
       count(*) FILTER (plausible) AS valid_rows,
       count(*) FILTER (NOT plausible) AS quarantined_rows,
       count(plausible) AS combined_rows
FROM judged
HAVING count(plausible) <> count(*)
