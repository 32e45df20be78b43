SELECT * FROM (
    SELECT 'fact_orders_' || order_month AS table_name, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total
    FROM build_order_fact GROUP BY order_month
    UNION ALL SELECT 'curated_payments_aggregated', count(*), coalesce(sum(total_paid_amount), 0)
    FROM build_payment_aggregate
    UNION ALL SELECT 'mart_daily_metrics', count(*), coalesce(sum(total_revenue_raw), 0) FROM build_daily_metrics
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM build_customer_dimension
)
WHERE row_count > 0
