SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS row_count,
       count(DISTINCT (name, email, country, signup_date)) AS variant_count
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', order_id, count(*), count(DISTINCT (customer_id, order_date, amount, currency, status, items))
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_fx_rates', rate_date || '|' || base_currency || '|' || quote_currency AS key_value,
       count(*), count(DISTINCT (fx_rate, source))
FROM raw_fx_rates WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
