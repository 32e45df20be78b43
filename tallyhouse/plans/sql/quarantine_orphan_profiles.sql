SELECT *, 'UNKNOWN_CUSTOMER' AS issue FROM clean_customer_profiles ANTI JOIN raw_customers USING (customer_id)
