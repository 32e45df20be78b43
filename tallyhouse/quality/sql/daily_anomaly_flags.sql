SELECT order_date AS report_date, count(*) AS order_count,
       count(*) FILTER (o.amount IS NULL) AS no_amount,
       count(*) FILTER (o.amount <= 0) AS not_positive,
       count(*) FILTER (o.amount > 0 AND paid_amount > o.amount) AS overpaid,
       count(*) FILTER (risk_score IS NULL) AS no_risk_score,
       count(*) FILTER (rate_kind = 'DEFAULTED') AS rate_defaulted,
       count(*) FILTER (rate_kind = 'GAP_FILLED') AS rate_gap_filled,
       count(*) FILTER (rate_kind = 'SPIKE_REPLACED') AS rate_spike_replaced
FROM rated_orders o JOIN order_exposure USING (order_id)
GROUP BY order_date
