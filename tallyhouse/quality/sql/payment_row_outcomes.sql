SELECT arrival_no, order_id,
       CASE WHEN order_id IS NULL THEN 'NO_ORDER_ID'
            WHEN order_id IN (SELECT order_id FROM load_orders) THEN 'LOADED'
            WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'DROPPED_ORDER'
            ELSE 'UNKNOWN_ORDER'
       END AS outcome
FROM raw_payments
