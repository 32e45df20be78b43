SELECT order_id, o.customer_id, order_date, amount, currency, status, segment, kyc_status, risk_score,
       fx_rate, usd::DOUBLE AS amount_usd, order_month
FROM loaded_orders_in_dollars o
LEFT JOIN clean_customer_profiles p
    ON o.customer_id = p.customer_id
    AND effective_from <= order_date AND order_date < coalesce(effective_to, 'infinity')
