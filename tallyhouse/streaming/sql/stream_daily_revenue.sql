SELECT order_date, currency, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue_raw,
       coalesce(sum(usd), 0)::DOUBLE AS revenue_usd
FROM converted_orders
GROUP BY ALL
