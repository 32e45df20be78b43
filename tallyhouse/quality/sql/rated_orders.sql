-- Every loaded order with the kind of rate that converts it.
SELECT o.*,
       CASE WHEN currency = 'USD' THEN 'BASE'
            WHEN own_rate IS NULL THEN 'DEFAULTED'
            WHEN q.fx_rate IS NOT NULL AND NOT is_spike THEN 'QUOTED'
            WHEN is_spike THEN 'SPIKE_REPLACED'
            ELSE 'GAP_FILLED'
       END AS rate_kind
FROM loaded_orders_in_dollars o
LEFT JOIN screened_quotes q ON o.order_date = q.rate_date AND o.currency = q.quote_currency
