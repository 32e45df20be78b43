WITH scores AS (
    SELECT order_id, max(risk_score) AS risk_score FROM build_order_fact GROUP BY order_id
)
SELECT order_id, customer_id, currency, amount, coalesce(total_paid_amount, 0) AS paid_amount,
       CASE WHEN amount IS NOT NULL THEN greatest(amount - paid_amount, 0) END AS unpaid_amount,
       risk_score, if(risk_score > 80, unpaid_amount, 0) AS high_risk_unpaid
FROM load_orders JOIN scores USING (order_id) LEFT JOIN build_payment_aggregate USING (order_id)
