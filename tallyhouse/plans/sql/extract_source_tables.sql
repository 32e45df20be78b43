SELECT * FROM raw_customer_profile
