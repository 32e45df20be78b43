WITH states AS (
    SELECT customer_id, segment, kyc_status, risk_score, country_iso2, effective_from, NULL AS change_id, profile_id
    FROM raw_customer_profile
    UNION ALL
    SELECT customer_id, segment, kyc_status, risk_score, country_iso2, effective_from, change_id, NULL
    FROM profile_changes
)
SELECT * EXCLUDE (profile_id) FROM states
WHERE effective_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC, change_id DESC NULLS LAST,
                           profile_id DESC) = 1
