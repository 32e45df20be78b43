SELECT row_number() OVER (ORDER BY p.customer_id, p.effective_from NULLS LAST, p.profile_id) AS profile_id,
       p.profile_id AS source_profile_id, p.* EXCLUDE (profile_id)
FROM clean_customer_profiles p SEMI JOIN raw_customers USING (customer_id)
