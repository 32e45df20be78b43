WITH outcomes AS (
    SELECT o.arrival_no, o.order_id, f.arrival_no AS first_no,
           CASE WHEN o.order_id IS NULL THEN 'NO_ORDER_ID'
                WHEN o.customer_id IS NULL THEN 'NO_CUSTOMER_ID'
                WHEN o.order_day IS NULL THEN 'BAD_DATE'
                WHEN f.arrival_no < o.arrival_no THEN 'DUPLICATE'
                WHEN o.customer_id IN (SELECT customer_id FROM raw_customers) THEN 'LOADED'
                ELSE 'UNKNOWN_CUSTOMER'
           END AS outcome
    FROM dated_orders o LEFT JOIN first_order_arrivals f ON o.order_id = f.order_id
)
SELECT arrival_no, order_id, outcome, CASE WHEN outcome = 'DUPLICATE' THEN first_no END AS first_arrival_no
FROM outcomes
