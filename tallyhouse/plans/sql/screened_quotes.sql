-- The preferred dollar quote of each day and currency, tested against its trailing median.
WITH finite AS (
    SELECT * REPLACE (CASE WHEN isfinite(fx_rate) THEN fx_rate END AS fx_rate)
    FROM raw_fx_rates
    WHERE base_currency = 'USD' AND rate_date IS NOT NULL AND quote_currency IS NOT NULL
), kept AS (
    SELECT * FROM finite
    QUALIFY row_number() OVER (PARTITION BY rate_date, quote_currency
                               ORDER BY source NULLS LAST, ingested_at NULLS LAST, fx_rate NULLS LAST) = 1
), with_median AS (
    SELECT *, median(fx_rate) OVER (PARTITION BY quote_currency ORDER BY rate_date ROWS 6 PRECEDING) AS rolling_median
    FROM kept
)
SELECT *,
       coalesce(CASE WHEN rolling_median = 0 THEN fx_rate != 0
                     ELSE abs(fx_rate - rolling_median) / rolling_median > 0.5 END, false) AS is_spike
FROM with_median
