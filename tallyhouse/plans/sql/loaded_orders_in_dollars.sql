SELECT * FROM converted_orders SEMI JOIN raw_customers USING (customer_id)
