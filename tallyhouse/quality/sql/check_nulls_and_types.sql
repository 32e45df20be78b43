SELECT 'raw_customers' AS table_name, arrival_no, 'customer_id' AS column_name, 'NULL' AS issue,
       customer_id AS raw_value
FROM raw_customers WHERE customer_id IS NULL
UNION ALL SELECT 'raw_orders', arrival_no, 'order_id', 'NULL', NULL FROM raw_orders WHERE order_id IS NULL
UNION ALL SELECT 'raw_orders', arrival_no, 'customer_id', 'NULL', NULL FROM raw_orders WHERE customer_id IS NULL
UNION ALL SELECT 'raw_orders', arrival_no, 'order_date', if(order_date IS NULL, 'NULL', 'UNREADABLE'), order_date
FROM dated_orders WHERE order_day IS NULL
UNION ALL SELECT 'raw_payments', arrival_no, 'order_id', 'NULL', NULL FROM raw_payments WHERE order_id IS NULL
UNION ALL SELECT 'raw_payments', arrival_no, 'payment_date', 'UNREADABLE', payment_date
FROM typed_payments WHERE payment_date IS NOT NULL AND payment_day IS NULL
UNION ALL SELECT 'raw_payments', arrival_no, 'paid_amount', 'UNREADABLE', paid_amount
FROM typed_payments WHERE paid_amount IS NOT NULL AND paid IS NULL
