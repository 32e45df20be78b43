SELECT * FROM build_order_fact
