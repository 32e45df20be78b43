-- First arrivals with their rate and dollar value. The inner round removes binary noise at half cents.
SELECT o.*, strftime(order_date, '%Y_%m') AS order_month, coalesce(r.fx_rate, 1) AS fx_rate, r.fx_rate AS own_rate,
       round(round(amount * 100 / nullif(coalesce(r.fx_rate, 1), 0), 8))::HUGEINT * 0.01 AS usd
FROM first_order_arrivals o
LEFT JOIN clean_fx_rates r ON o.order_date = r.rate_date AND o.currency = r.quote_currency
