SELECT month_key, customer_id, revenue::DOUBLE AS total_revenue, revenue_dense_rank, customer_fname, customer_lname
FROM (
    SELECT *, (dense_rank() OVER (PARTITION BY month_key ORDER BY revenue DESC))::INT AS revenue_dense_rank
    FROM cut_month_revenue
)
JOIN retail_customers USING (customer_id)
WHERE revenue_dense_rank <= 5
