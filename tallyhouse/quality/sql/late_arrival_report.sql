WITH lags AS (
    SELECT 'orders' AS source_name, order_day AS day, ingested_at::DATE - order_day AS lag FROM dated_orders
    UNION ALL SELECT 'payments', payment_day, ingested_at::DATE - payment_day FROM typed_payments
), ranked AS (
    SELECT source_name, strftime(day, '%Y_%m') AS event_month, lag,
           row_number() OVER (PARTITION BY source_name, event_month ORDER BY lag) AS position,
           count(*) OVER (PARTITION BY source_name, event_month) AS n
    FROM lags WHERE day IS NOT NULL
)
SELECT source_name, event_month, count(*) AS row_count,
       count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 7) AS late_count,
       (min(lag) FILTER (position * 100 >= n * 50))::INT AS median_lag,
       (min(lag) FILTER (position * 100 >= n * 99))::INT AS p99_lag,
       max(lag)::INT AS max_lag
FROM ranked
GROUP BY ALL
