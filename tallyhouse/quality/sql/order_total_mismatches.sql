WITH lines AS (
    SELECT arrival_no, order_id, amount, unnest(items) AS item FROM raw_orders
), summed AS (
    SELECT arrival_no, order_id, amount, count(*)::INT AS item_count,
           sum(item.qty * try_cast(item.unit_price::VARCHAR AS DECIMAL(26, 2))) AS items_total
    FROM lines
    GROUP BY ALL
    HAVING bool_and(item.qty IS NOT NULL AND coalesce(isfinite(item.unit_price), false))
)
SELECT *, amount - items_total AS difference FROM summed WHERE amount != items_total
