WITH fares AS (
    SELECT file_start_date AS month, fare_amount FROM staged
    WHERE file_start_date IS NOT NULL AND fare_amount IS NOT NULL
), pairs AS (
    SELECT month AS file_month, lag(month) OVER (ORDER BY month) AS previous_month,
           count(*) AS fare_count, lag(count(*)) OVER (ORDER BY month) AS previous_count
    FROM fares GROUP BY month
), gaps AS (
    SELECT pairs.*,
           sum(CAST(month = file_month AS INTEGER)) OVER up_to_fare / fare_count
           - sum(CAST(month = previous_month AS INTEGER)) OVER up_to_fare / previous_count AS gap
    FROM pairs JOIN fares ON month BETWEEN previous_month AND file_month
    WINDOW up_to_fare AS (PARTITION BY file_month ORDER BY fare_amount)
)
SELECT file_month, previous_month, fare_count, previous_count, max(abs(gap)) AS max_gap FROM gaps GROUP BY ALL
