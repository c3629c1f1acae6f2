SELECT customer_id, customer_fname, customer_lname
FROM retail_customers LEFT JOIN retail_orders ON customer_id = order_customer_id
WHERE order_id IS NULL
