SELECT CASE WHEN file_start_date IS NULL OR pickup_datetime IS NULL THEN 'unknown'
            WHEN pickup_datetime >= file_start_date AND pickup_datetime < file_end_date THEN 'inside'
            WHEN pickup_datetime >= file_start_date - 2 AND pickup_datetime < file_end_date + 2 THEN 'near'
            ELSE 'far' END AS month_verdict,
       CASE plausible WHEN true THEN 'valid' WHEN false THEN 'quarantined' ELSE 'undecided' END AS rule_verdict,
       count(*) AS row_count, sum(total_amount) AS total_amount
FROM judged
GROUP BY ALL
