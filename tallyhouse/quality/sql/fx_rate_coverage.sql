SELECT order_month, currency, rate_kind, count(*) AS order_count, coalesce(sum(amount), 0) AS amount_total
FROM rated_orders
GROUP BY ALL
