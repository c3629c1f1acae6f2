SELECT month_key, customer_id, revenue::DOUBLE AS total_revenue, revenue_rank, customer_fname, customer_lname
FROM ranked_customers
WHERE revenue_rank <= 5
