SELECT 'clean_customers' AS dataset, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys
FROM clean_customers
UNION ALL SELECT 'clean_orders', count(*), count(DISTINCT order_id) FROM clean_orders
UNION ALL SELECT 'clean_payments', count(*), count(DISTINCT order_id) FROM clean_payments
UNION ALL SELECT 'clean_fx_rates', count(*), count(DISTINCT quote_currency) FROM clean_fx_rates
UNION ALL SELECT 'clean_customer_profiles', count(*), count(DISTINCT customer_id) FROM clean_customer_profiles
UNION ALL SELECT 'quarantine_fx_spikes', count(*), count(DISTINCT quote_currency) FROM quarantine_fx_spikes
UNION ALL SELECT 'quarantine_country_mismatches', count(*), count(DISTINCT customer_id)
FROM quarantine_country_mismatches
UNION ALL SELECT 'quarantine_profile_overlaps', count(*), count(DISTINCT customer_id) FROM quarantine_profile_overlaps
