SELECT c.customer_id, count(o.order_id) AS order_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
       coalesce(sum(usd), 0)::DOUBLE AS revenue_usd,
       count(*) FILTER (amount > coalesce(total_paid_amount, 0)) AS unpaid_orders
FROM clean_customers c
LEFT JOIN loaded_orders_in_dollars o ON c.customer_id = o.customer_id
LEFT JOIN build_payment_aggregate p ON o.order_id = p.order_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id
