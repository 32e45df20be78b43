WITH changes AS (
    SELECT * FROM profile_changes WHERE effective_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_from ORDER BY change_id DESC) = 1
), versions AS (
    SELECT 'stored' AS origin, profile_id AS origin_id, customer_id, segment, kyc_status, risk_score, country_iso2,
           effective_from, effective_to, is_current
    FROM raw_customer_profile ANTI JOIN changes USING (customer_id, effective_from)
    UNION ALL
    SELECT 'change', change_id, customer_id, segment, kyc_status, risk_score, country_iso2, effective_from, NULL, NULL
    FROM changes
), closed AS (
    SELECT *, effective_from IS NOT NULL AND customer_id IN (SELECT customer_id FROM changes) AS is_touched,
           least(effective_to,
                 lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from NULLS LAST, origin_id))
               AS new_end
    FROM versions
)
SELECT * EXCLUDE (is_touched, new_end)
         REPLACE (if(is_touched, new_end, effective_to) AS effective_to,
                  if(is_touched, new_end IS NULL, is_current) AS is_current)
FROM closed
