-- Every profile version with the country of its customer record and the start of the next version.
SELECT p.*, coalesce(c.country, p.country_iso2) AS reconciled_country,
       lead(effective_from) OVER (PARTITION BY p.customer_id ORDER BY effective_from NULLS LAST, profile_id)
           AS next_effective_from
FROM raw_customer_profile p
LEFT JOIN clean_customers c ON p.customer_id = c.customer_id
