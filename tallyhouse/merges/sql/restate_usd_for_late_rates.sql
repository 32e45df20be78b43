WITH kept AS (
    SELECT rate_date, quote_currency, CASE WHEN isfinite(fx_rate) THEN fx_rate END AS rate
    FROM raw_fx_rates
    WHERE base_currency = 'USD' AND rate_date IS NOT NULL AND quote_currency IS NOT NULL
      AND ingested_at < TIMESTAMP '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY rate_date, quote_currency ORDER BY source NULLS LAST, ingested_at,
                               rate NULLS LAST) = 1
), good AS (
    SELECT *, median(rate) OVER (PARTITION BY quote_currency ORDER BY rate_date ROWS 6 PRECEDING) AS middle
    FROM kept
    QUALIFY if(middle = 0, rate = 0, abs(rate - middle) / middle <= 0.5)
), earliest AS (
    SELECT quote_currency, arg_min(rate, rate_date) AS first_rate FROM good GROUP BY quote_currency
), compared AS (
    SELECT order_id, order_date, currency, amount, fx_rate AS new_rate,
           coalesce(CASE WHEN order_date BETWEEN (SELECT min(rate_date) FROM kept) AND (SELECT max(rate_date) FROM kept)
                         THEN coalesce(good.rate, first_rate) END, 1) AS old_rate
    FROM loaded_orders_in_dollars o
    ASOF LEFT JOIN good ON o.currency = good.quote_currency AND o.order_date >= good.rate_date
    LEFT JOIN earliest ON o.currency = earliest.quote_currency
    WHERE order_date < DATE '2025-10-01'
)
SELECT order_id, order_date, currency, old_rate, new_rate,
       round(round(amount * 100 / nullif(old_rate, 0), 8)) / 100 AS old_usd,
       round(round(amount * 100 / nullif(new_rate, 0), 8)) / 100 AS new_usd,
       round(new_usd - old_usd, 2) AS difference_usd
FROM compared
WHERE old_rate != new_rate
