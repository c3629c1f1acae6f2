SELECT customer_id, customer_fname, customer_lname, count(order_id) AS earlier_orders,
       max(order_day) AS last_order_day, coalesce(sum(amount), 0)::DOUBLE AS earlier_revenue
FROM retail_customers
LEFT JOIN (SELECT * FROM dated_orders WHERE order_day < DATE '2023-07-01') USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM dated_orders WHERE order_day BETWEEN '2023-07-01' AND '2023-12-31')
GROUP BY ALL
