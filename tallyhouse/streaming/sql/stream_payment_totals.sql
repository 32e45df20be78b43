SELECT order_id, sum(paid) AS total_paid_amount, max(payment_day) AS last_payment_date, count(*) AS payment_count
FROM typed_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
