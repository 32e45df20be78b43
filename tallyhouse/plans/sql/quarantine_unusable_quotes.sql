SELECT *, if(rate_date IS NULL OR base_currency IS NULL OR quote_currency IS NULL, 'NULL_KEY', 'OTHER_BASE') AS issue
FROM raw_fx_rates
WHERE rate_date IS NULL OR quote_currency IS NULL OR base_currency IS DISTINCT FROM 'USD'
