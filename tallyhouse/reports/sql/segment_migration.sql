WITH entered AS (
    SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY effective_from, profile_id) AS from_segment
    FROM raw_customer_profile
    WHERE effective_from IS NOT NULL AND segment IS NOT NULL
    QUALIFY from_segment IS DISTINCT FROM segment
), moves AS (
    SELECT *, effective_from::DATE
              - lag(effective_from::DATE) OVER (PARTITION BY customer_id ORDER BY effective_from, profile_id) AS stay
    FROM entered
)
SELECT strftime(effective_from, '%Y_%m') AS move_month, from_segment, segment AS to_segment, count(*) AS move_count,
       count(DISTINCT customer_id) AS customer_count, avg(stay) AS mean_stay_days
FROM moves
WHERE from_segment IS NOT NULL
GROUP BY ALL
