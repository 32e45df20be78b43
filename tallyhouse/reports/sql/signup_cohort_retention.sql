WITH cohorts AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y_%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM standardize_customers WHERE signup_date IS NOT NULL
)
SELECT cohort_month, datediff('month', signup_date, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM cohorts JOIN load_orders USING (customer_id)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
