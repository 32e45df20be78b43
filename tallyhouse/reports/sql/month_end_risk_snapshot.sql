WITH snapshots AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS instant
), in_force AS (
    SELECT * FROM load_customer_profiles
    JOIN snapshots ON effective_from <= instant AND instant < coalesce(effective_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY customer_id, instant ORDER BY effective_from DESC,
                               source_profile_id DESC) = 1
)
SELECT instant::DATE AS snapshot_date, segment, kyc_status, count(*) AS customer_count,
       count(*) FILTER (risk_score > 80) AS high_risk_count, avg(risk_score) AS mean_risk_score
FROM in_force
GROUP BY ALL
