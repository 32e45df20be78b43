SELECT order_month, sku, sum(qty)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(line_total / nullif(fx_rate, 0)), 0) AS revenue_usd
FROM order_items JOIN loaded_orders_in_dollars USING (order_id)
WHERE sku IS NOT NULL AND qty IS NOT NULL AND isfinite(unit_price)
GROUP BY ALL
