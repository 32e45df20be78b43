-- Every raw order row with its date read by the first format that gives a real date.
SELECT *,
       CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}[-/]\d\d[-/]\d\d')
                THEN try_strptime(trim(order_date, ' '), ['%Y-%m-%d', '%Y/%m/%d'])
            WHEN regexp_full_match(trim(order_date, ' '), '\d\d[-/]\d\d[-/]\d{4}')
                THEN coalesce(try_strptime(trim(order_date, ' '), ['%m-%d-%Y', '%m/%d/%Y']),
                              try_strptime(trim(order_date, ' '), ['%d-%m-%Y', '%d/%m/%Y']))
       END::DATE AS order_day
FROM raw_orders
