WITH counts AS (
    SELECT customer_id, count(*) AS version_count,
           count(*) FILTER (p.is_current) AS current_count,
           count(*) FILTER (p.effective_from IS NULL) AS undated_count,
           count(*) FILTER (p.effective_to IS NULL AND next_effective_from IS NOT NULL) AS open_early_count,
           count(*) FILTER (p.effective_to < next_effective_from) AS gap_count,
           count(*) FILTER (p.effective_to < p.effective_from) AS inverted_count
    FROM clean_customer_profiles p JOIN compared_profiles USING (profile_id, customer_id)
    GROUP BY customer_id
)
SELECT * FROM counts WHERE current_count != 1 OR undated_count + open_early_count + gap_count + inverted_count > 0
