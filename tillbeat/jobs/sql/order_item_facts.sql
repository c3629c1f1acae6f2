SELECT order_item_id, order_id, order_day, month_key, order_status, customer_id, customer_state, product_id,
       product_name, category_name, department_name, quantity, amount::DOUBLE AS subtotal
FROM (SELECT DISTINCT * FROM items)
LEFT JOIN (SELECT * EXCLUDE (amount) FROM all_orders) USING (order_id)
LEFT JOIN retail_customers USING (customer_id)
LEFT JOIN catalogue USING (product_id)
LEFT JOIN retail_departments USING (department_id)
