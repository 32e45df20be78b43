SELECT row_number() OVER (ORDER BY arrival_no) AS payment_id, arrival_no, order_id,
       payment_day AS payment_date, payment_method, paid AS paid_amount
FROM typed_payments SEMI JOIN load_orders USING (order_id)
