WITH monthly AS (
    SELECT order_month, customer_id, count(*) AS order_count, coalesce(sum(usd), 0) AS revenue
    FROM loaded_orders_in_dollars GROUP BY ALL
)
SELECT order_month,
       row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, customer_id)::INT AS revenue_rank,
       customer_id, name, order_count, revenue::DOUBLE AS revenue_usd,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS revenue_share
FROM monthly JOIN clean_customers USING (customer_id)
QUALIFY revenue_rank <= 10
