WITH exposed AS (
    SELECT *, coalesce(total_paid_amount, 0) AS paid,
           CASE WHEN amount IS NOT NULL THEN greatest(amount - coalesce(total_paid_amount, 0), 0) END AS unpaid
    FROM build_order_fact LEFT JOIN build_payment_aggregate USING (order_id)
)
SELECT order_date AS report_date,
       coalesce(sum(amount), 0) AS total_revenue_raw,
       coalesce(sum(amount_usd::DECIMAL(28, 2)), 0)::DOUBLE AS total_revenue_usd,
       sum(paid) AS paid_exposure,
       coalesce(sum(unpaid), 0) AS unpaid_exposure,
       coalesce(sum(unpaid) FILTER (risk_score > 80), 0) AS high_risk_unpaid_amounts,
       coalesce(min(top.segment), 'N/A') AS top_segment_by_revenue
FROM exposed LEFT JOIN (SELECT * FROM daily_segment_revenue WHERE revenue_rank = 1) top USING (order_date)
WHERE EXISTS (SELECT 1 FROM build_payment_aggregate)
GROUP BY order_date
