SELECT order_date AS report_date,
       coalesce(sum(amount), 0) AS total_revenue_raw,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue_usd,
       coalesce(sum(total_paid_amount), 0) AS paid_exposure,
       sum(greatest(amount - coalesce(total_paid_amount, 0), 0)) AS unpaid_exposure,
       0::DECIMAL(28, 2) AS high_risk_unpaid_amounts,
       'N/A' AS top_segment_by_revenue
FROM load_orders LEFT JOIN build_payment_aggregate USING (order_id)
WHERE EXISTS (SELECT 1 FROM build_payment_aggregate)
GROUP BY order_date
