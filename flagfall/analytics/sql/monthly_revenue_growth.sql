WITH months AS (
    SELECT pu_borough, pickup_month, count(*) AS trip_count, round(coalesce(sum(total_amount), 0), 2) AS total_revenue
    FROM trips GROUP BY ALL
)
SELECT m.*, m.total_revenue / nullif(a.total_revenue, 0) AS month_ratio,
       m.total_revenue / nullif(b.total_revenue, 0) AS year_ratio,
       round(sum(m.total_revenue) OVER (PARTITION BY m.pu_borough, year(m.pickup_month) ORDER BY m.pickup_month), 2)
           AS year_to_date
FROM months m
LEFT JOIN months a ON a.pu_borough = m.pu_borough AND a.pickup_month = m.pickup_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.pu_borough = m.pu_borough AND b.pickup_month = m.pickup_month - INTERVAL 12 MONTH
