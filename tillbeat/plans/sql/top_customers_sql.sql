SELECT month_key, customer_id, revenue::DOUBLE AS total_revenue, customer_fname, customer_lname,
       revenue_rank, revenue_dense_rank
FROM ranked_customers
WHERE revenue_rank <= 5
