-- The usable row of each order that came first, whether or not its customer is known.
SELECT * FROM clean_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_no) = 1
