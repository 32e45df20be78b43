WITH entries AS (
    SELECT 'ORDER' AS entry_type, arrival_no, customer_id, currency, order_date AS entry_date, order_id, amount
    FROM load_orders
    UNION ALL
    SELECT 'PAYMENT', p.arrival_no, customer_id, currency, payment_date, order_id, -paid_amount
    FROM load_payments p JOIN load_orders USING (order_id)
)
SELECT *, sum(amount) OVER (PARTITION BY customer_id, currency ORDER BY entry_date, entry_type, arrival_no) AS balance
FROM entries
WHERE entry_date IS NOT NULL AND amount IS NOT NULL
