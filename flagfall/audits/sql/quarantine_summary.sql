SELECT CASE WHEN dropoff_datetime < pickup_datetime THEN 'reversed'
            WHEN pickup_datetime < TIMESTAMP '2020-01-01' THEN 'too_old'
            WHEN pickup_datetime >= TIMESTAMP '2026-11-01' THEN 'too_far_ahead'
            WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'undecided'
            ELSE 'valid' END AS reason,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM staged
GROUP BY reason
