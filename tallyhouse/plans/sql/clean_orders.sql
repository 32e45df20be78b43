SELECT arrival_no, order_id, customer_id, order_day AS order_date, amount, currency, status, items
FROM dated_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_day IS NOT NULL
