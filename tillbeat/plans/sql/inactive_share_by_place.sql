SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
       customer_state, customer_city, count(*) AS customer_count, count(*) FILTER (inactive) AS inactive_count,
       inactive_count / nullif(customer_count, 0) AS inactive_share
FROM (SELECT *, customer_id NOT IN (SELECT order_customer_id FROM retail_orders) AS inactive FROM retail_customers)
GROUP BY ROLLUP (customer_state, customer_city)
