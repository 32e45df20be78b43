SELECT * REPLACE (nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
                  nullif(order_date, '') AS order_date, nullif(currency, '') AS currency, nullif(status, '') AS status)
FROM raw_orders
