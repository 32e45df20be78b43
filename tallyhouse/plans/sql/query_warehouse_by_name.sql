WITH months AS (
    SELECT order_month, count(*) AS fact_rows,
           count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM build_payment_aggregate))
               AS orders_with_payment,
           count(DISTINCT customer_id)
               FILTER (customer_id IN (SELECT customer_id FROM build_customer_dimension WHERE risk_score > 80))
               AS high_risk_customers
    FROM build_order_fact
    GROUP BY order_month
), days AS (
    SELECT strftime(report_date, '%Y_%m') AS order_month, count(*) AS mart_days, sum(unpaid_exposure) AS unpaid
    FROM build_daily_metrics
    GROUP BY ALL
)
SELECT months.*, coalesce(mart_days, 0) AS mart_days, coalesce(unpaid, 0)::DECIMAL(28, 2) AS unpaid_exposure
FROM months LEFT JOIN days USING (order_month)
