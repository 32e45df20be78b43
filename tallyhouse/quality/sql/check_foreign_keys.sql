SELECT 'raw_orders' AS table_name, customer_id AS missing_key, count(*) AS row_count
FROM raw_orders ANTI JOIN raw_customers USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'raw_customer_profile', customer_id, count(*)
FROM raw_customer_profile ANTI JOIN raw_customers USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'raw_payments', order_id, count(*)
FROM raw_payments ANTI JOIN raw_orders USING (order_id) WHERE order_id IS NOT NULL GROUP BY order_id
