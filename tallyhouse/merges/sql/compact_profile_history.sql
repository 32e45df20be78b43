WITH flagged AS (
    SELECT *, coalesce(lag(effective_to) OVER history = effective_from, false)
              AND lag([segment, kyc_status, risk_score::VARCHAR, country_iso2]) OVER history
                  IS NOT DISTINCT FROM [segment, kyc_status, risk_score::VARCHAR, country_iso2] AS continues
    FROM clean_customer_profiles
    WHERE effective_from IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from, profile_id)
), runs AS (
    SELECT *,
           count(*) FILTER (NOT continues) OVER (PARTITION BY customer_id ORDER BY effective_from, profile_id) AS run_no
    FROM flagged
)
SELECT first(profile_id ORDER BY effective_from, profile_id) AS profile_id, customer_id, segment, kyc_status,
       risk_score, country_iso2, min(effective_from) AS effective_from,
       last(effective_to ORDER BY effective_from, profile_id) AS effective_to, count(*) AS version_count
FROM runs
GROUP BY customer_id, run_no, segment, kyc_status, risk_score, country_iso2
