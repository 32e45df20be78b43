WITH progress AS (
    SELECT order_id, payment_date, sum(paid_amount) OVER (PARTITION BY order_id ORDER BY payment_date) AS paid_so_far
    FROM load_payments
    WHERE payment_date IS NOT NULL AND paid_amount IS NOT NULL
)
SELECT order_id, order_date, min(payment_date) AS first_payment_date,
       min(payment_date) FILTER (paid_so_far >= amount) AS settled_date,
       (settled_date - order_date)::INT AS days_to_settle
FROM load_orders LEFT JOIN progress USING (order_id)
WHERE amount > 0
GROUP BY order_id, order_date
