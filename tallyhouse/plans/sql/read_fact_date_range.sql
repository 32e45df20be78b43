SELECT * EXCLUDE (order_month) FROM build_order_fact WHERE order_date BETWEEN DATE '2025-02-15' AND DATE '2025-05-14'
