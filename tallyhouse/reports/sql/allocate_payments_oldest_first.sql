WITH stretches AS (
    SELECT *, abs(amount) AS size,
           sum(abs(amount)) OVER (PARTITION BY customer_id, currency, entry_type ORDER BY entry_date,
                                  arrival_no) AS stop
    FROM customer_statement
    WHERE if(entry_type = 'ORDER', amount > 0, amount < 0)
)
SELECT c.arrival_no AS payment_arrival_no, d.order_id, d.customer_id, d.currency,
       least(c.stop, d.stop) - greatest(c.stop - c.size, d.stop - d.size) AS allocated
FROM (SELECT * FROM stretches WHERE entry_type = 'ORDER') d
JOIN (SELECT * FROM stretches WHERE entry_type = 'PAYMENT') c
    ON d.customer_id = c.customer_id AND d.currency IS NOT DISTINCT FROM c.currency
    AND d.stop - d.size < c.stop AND c.stop - c.size < d.stop
