SELECT * EXCLUDE (items) FROM load_orders
