WITH valued AS (
    SELECT currency, strftime(payment_date, '%Y_%m') AS payment_month,
           round(round(paid_amount * 100 / own_rate, 8))::HUGEINT AS cents_then,
           round(round(paid_amount * 100 / r.fx_rate, 8))::HUGEINT AS cents_now
    FROM load_payments JOIN loaded_orders_in_dollars o USING (order_id)
    JOIN clean_fx_rates r ON payment_date = r.rate_date AND o.currency = r.quote_currency
    WHERE paid_amount IS NOT NULL AND own_rate > 0 AND r.fx_rate > 0
)
SELECT currency, payment_month, count(*) AS payment_count, sum(cents_then) / 100 AS usd_at_order_rate,
       sum(cents_now) / 100 AS usd_at_payment_rate, sum(cents_now - cents_then) / 100 AS gain_usd
FROM valued
GROUP BY ALL
