SELECT * FROM first_order_arrivals SEMI JOIN raw_customers USING (customer_id)
