WITH landings AS (
    SELECT order_id, bool_or(ingested_at < TIMESTAMP '2025-10-01') AS earlier,
           bool_or(ingested_at >= TIMESTAMP '2025-10-01') AS later
    FROM raw_payments GROUP BY order_id
)
SELECT totals.*, CASE WHEN NOT later THEN 'kept' WHEN NOT earlier THEN 'inserted' ELSE 'updated' END AS origin
FROM build_payment_aggregate totals JOIN landings USING (order_id)
