WITH lines AS (
    SELECT order_id, generate_subscripts(items, 1)::INT AS line_no, order_date, currency, unnest(items) AS item
    FROM load_orders
)
SELECT order_id, line_no, order_date, currency, item.sku AS sku, item.qty AS qty, item.unit_price AS unit_price,
       item.qty * item.unit_price AS line_total
FROM lines
