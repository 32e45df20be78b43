WITH billable AS (
    SELECT * FROM load_orders WHERE currency IS NOT NULL AND amount IS NOT NULL
), movements AS (
    SELECT currency, order_date AS report_date, amount AS billed, 0 AS received FROM billable
    UNION ALL
    SELECT currency, payment_date, 0, paid_amount FROM load_payments JOIN billable USING (order_id)
    WHERE payment_date IS NOT NULL AND paid_amount IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM movements
), daily AS (
    SELECT currency, report_date, coalesce(sum(billed), 0) AS billed, coalesce(sum(received), 0) AS received
    FROM (SELECT * FROM days, (SELECT DISTINCT currency FROM billable))
    LEFT JOIN movements USING (currency, report_date)
    GROUP BY ALL
)
SELECT *, sum(billed - received) OVER (PARTITION BY currency ORDER BY report_date) AS outstanding FROM daily
