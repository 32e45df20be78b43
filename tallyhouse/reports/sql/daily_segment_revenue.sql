SELECT order_date, segment, count(*) AS row_count, coalesce(sum(amount_usd::DECIMAL(28, 2)), 0)::DOUBLE AS revenue_usd,
       row_number() OVER (PARTITION BY order_date ORDER BY revenue_usd DESC, segment)::INT AS revenue_rank
FROM build_order_fact
WHERE segment IS NOT NULL
GROUP BY order_date, segment
