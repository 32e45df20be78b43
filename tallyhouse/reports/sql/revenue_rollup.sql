SELECT (3 - grouping(order_month) - grouping(country_iso2) - grouping(segment))::INT AS level,
       order_month, country_iso2, segment, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount_usd::DECIMAL(28, 2)), 0)::DOUBLE AS revenue_usd
FROM build_order_fact JOIN standardize_customers USING (customer_id)
GROUP BY ROLLUP (order_month, country_iso2, segment)
