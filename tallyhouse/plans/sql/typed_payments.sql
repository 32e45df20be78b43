-- Every raw payment row with its date and amount read.
SELECT *,
       CASE WHEN regexp_full_match(trim(payment_date, ' '), '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
            THEN try_strptime(trim(payment_date, ' '), ['%Y-%m-%d', '%d/%m/%Y'])
       END::DATE AS payment_day,
       CASE WHEN regexp_full_match(replace(trim(paid_amount, ' '), ',', ''), '-?\d+(\.\d+)?')
            THEN try_cast(replace(trim(paid_amount, ' '), ',', '') AS DECIMAL(18, 2))
       END AS paid
FROM raw_payments
