SELECT arrival_no, order_id, payment_day AS payment_date, paid AS paid_amount,
       lag(arrival_no) OVER same_money AS previous_arrival_no,
       (payment_day - lag(payment_day) OVER same_money)::INT AS days_apart
FROM typed_payments
WHERE order_id IS NOT NULL AND payment_day IS NOT NULL AND paid IS NOT NULL
WINDOW same_money AS (PARTITION BY order_id, payment_method, paid ORDER BY payment_day, arrival_no)
QUALIFY days_apart <= 3
