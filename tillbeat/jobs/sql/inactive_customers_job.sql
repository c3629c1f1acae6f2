SELECT * FROM customer_lines ANTI JOIN order_lines ON customer_id = order_customer_id
