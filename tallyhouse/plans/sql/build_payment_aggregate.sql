SELECT order_id, sum(paid_amount) AS total_paid_amount, max(payment_date) AS last_payment_date,
       count(*) AS payment_count
FROM load_payments
GROUP BY order_id
