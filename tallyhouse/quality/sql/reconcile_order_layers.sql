WITH layers AS (
    SELECT 'raw' AS layer, currency, amount FROM raw_orders
    UNION ALL SELECT 'cleaned', currency, amount FROM clean_orders
    UNION ALL SELECT 'loaded', currency, amount FROM load_orders
    UNION ALL SELECT 'fact', currency, amount FROM build_order_fact
)
SELECT currency,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       coalesce(sum(amount) FILTER (layer = 'raw'), 0) AS raw_amount,
       count(*) FILTER (layer = 'cleaned') AS cleaned_rows,
       coalesce(sum(amount) FILTER (layer = 'cleaned'), 0) AS cleaned_amount,
       count(*) FILTER (layer = 'loaded') AS loaded_rows,
       coalesce(sum(amount) FILTER (layer = 'loaded'), 0) AS loaded_amount,
       count(*) FILTER (layer = 'fact') AS fact_rows,
       coalesce(sum(amount) FILTER (layer = 'fact'), 0) AS fact_amount
FROM layers
GROUP BY currency
