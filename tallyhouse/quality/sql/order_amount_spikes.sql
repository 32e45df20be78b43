SELECT order_id, customer_id, currency, order_date, amount,
       median((amount * 100)::HUGEINT::DOUBLE) OVER latest / 100 AS rolling_median
FROM load_orders
WHERE amount > 0
WINDOW latest AS (PARTITION BY customer_id, currency ORDER BY order_date, arrival_no ROWS 6 PRECEDING)
QUALIFY amount * 10 > median((amount * 100)::HUGEINT::DOUBLE) OVER latest
