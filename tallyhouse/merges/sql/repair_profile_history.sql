WITH closed AS (
    SELECT *, least(effective_to, next_effective_from) AS new_end,
           effective_from IS NOT NULL AND new_end IS NULL AS new_flag
    FROM compared_profiles
)
SELECT * EXCLUDE (reconciled_country, next_effective_from, new_end, new_flag)
         REPLACE (new_end AS effective_to, new_flag AS is_current),
       closed.effective_to IS DISTINCT FROM new_end AS end_changed,
       closed.is_current IS DISTINCT FROM new_flag AS flag_changed
FROM closed
