WITH columns AS (
    SELECT 'raw_customers' AS table_name,
           unnest(['customer_id', 'name', 'email', 'country', 'signup_date']) AS column_name
    UNION ALL SELECT 'raw_orders', unnest(['order_id', 'customer_id', 'order_date', 'currency', 'status'])
    UNION ALL SELECT 'raw_payments', unnest(['order_id', 'payment_date', 'payment_method', 'paid_amount'])
), cells AS (
    SELECT 'raw_customers' AS table_name, column_name, value
    FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, name, email, country, signup_date))
    UNION ALL SELECT 'raw_orders', column_name, value
    FROM raw_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, customer_id, order_date, currency, status))
    UNION ALL SELECT 'raw_payments', column_name, value
    FROM raw_payments
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, payment_date, payment_method, paid_amount))
), frequencies AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM columns LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
