WITH paid AS (
    SELECT order_id, sum(paid_amount) AS paid
    FROM load_payments WHERE payment_date <= DATE '2025-12-31' GROUP BY order_id
), aged AS (
    SELECT customer_id, currency, amount - coalesce(paid, 0) AS open, DATE '2025-12-31' - order_date AS age
    FROM load_orders LEFT JOIN paid USING (order_id)
)
SELECT customer_id, currency, count(*) AS open_orders,
       sum(if(age <= 30, open, 0)) AS days_0_30, sum(if(age BETWEEN 31 AND 60, open, 0)) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, open, 0)) AS days_61_90, sum(if(age > 90, open, 0)) AS days_over_90,
       sum(open) AS total_open
FROM aged
WHERE age >= 0 AND open > 0
GROUP BY ALL
