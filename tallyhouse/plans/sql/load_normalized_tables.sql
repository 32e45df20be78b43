SELECT 'customers' AS table_name, count(*) AS rows_in, count(*) AS row_count, NULL::DECIMAL(28, 2) AS amount_total
FROM clean_customers
UNION ALL SELECT 'customer_profile', (SELECT count(*) FROM clean_customer_profiles), count(*), NULL
FROM load_customer_profiles
UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders), count(*), coalesce(sum(amount), 0) FROM load_orders
UNION ALL SELECT 'payments', (SELECT count(*) FROM clean_payments), count(*), coalesce(sum(paid_amount), 0)
FROM load_payments
UNION ALL SELECT 'fx_rates_daily', count(*), count(*), NULL FROM clean_fx_rates
