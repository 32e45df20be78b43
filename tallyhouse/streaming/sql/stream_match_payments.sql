SELECT p.arrival_no AS payment_arrival_no, o.arrival_no AS order_arrival_no, p.order_id, o.customer_id,
       (epoch_us(p.ingested_at) - epoch_us(o.ingested_at)) / 3.6e9 AS wait_hours
FROM raw_payments p
LEFT JOIN raw_orders o
    ON p.order_id = o.order_id
    AND o.ingested_at BETWEEN p.ingested_at - INTERVAL 90 DAY AND p.ingested_at + INTERVAL 7 DAY
