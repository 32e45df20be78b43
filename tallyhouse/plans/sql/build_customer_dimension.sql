SELECT c.customer_id, name, email, country, signup_date, segment, risk_score, kyc_status
FROM clean_customers c
LEFT JOIN (SELECT * FROM raw_customer_profile WHERE is_current) p ON c.customer_id = p.customer_id
