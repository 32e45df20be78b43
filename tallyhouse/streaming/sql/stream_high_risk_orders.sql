WITH latest AS (
    SELECT arrival_no, order_id, o.customer_id, order_date, amount, profile_id, risk_score, kyc_status, effective_to
    FROM clean_orders o JOIN raw_customer_profile p ON o.customer_id = p.customer_id AND effective_from <= order_date
    QUALIFY row_number() OVER (PARTITION BY arrival_no ORDER BY effective_from DESC, profile_id DESC) = 1
)
SELECT * EXCLUDE (effective_to) FROM latest
WHERE (effective_to IS NULL OR effective_to > order_date) AND (risk_score > 80 OR kyc_status = 'REJECTED')
