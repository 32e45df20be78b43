WITH earlier_orders AS (
    SELECT *
    FROM clean_orders SEMI JOIN (SELECT * FROM raw_orders WHERE ingested_at < TIMESTAMP '2025-12-01') USING (arrival_no)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_no) = 1
), earlier_fact AS (
    SELECT strftime(order_date, '%Y_%m') AS order_month, order_id, o.customer_id, order_date, amount, currency, status
    FROM earlier_orders o SEMI JOIN raw_customers c ON o.customer_id = c.customer_id
    LEFT JOIN clean_customer_profiles p
        ON o.customer_id = p.customer_id AND effective_from <= order_date
        AND order_date < coalesce(effective_to, 'infinity')
), both_states AS (
    SELECT *, 1 AS before, 0 AS after, NULL AS amount_usd FROM earlier_fact
    UNION ALL
    SELECT order_month, order_id, customer_id, order_date, amount, currency, status, 0, 1, amount_usd
    FROM build_order_fact
), per_order AS (
    SELECT order_month, sum(before) AS before, sum(after) AS after, sum(amount_usd::DECIMAL(28, 2)) AS usd
    FROM both_states GROUP BY order_month, order_id, customer_id, order_date, amount, currency, status
)
SELECT order_month, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
       coalesce(sum(usd), 0)::DOUBLE AS revenue_usd_after, bool_or(before != after) AS changed
FROM per_order
GROUP BY order_month
