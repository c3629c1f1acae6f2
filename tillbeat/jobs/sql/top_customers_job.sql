SELECT month_key, customer_id, revenue::DOUBLE AS total_revenue, customer_fname, customer_lname,
       (rank() OVER highest_first)::INT AS revenue_rank,
       (dense_rank() OVER highest_first)::INT AS revenue_dense_rank
FROM (SELECT month_key, customer_id, sum(amount) AS revenue FROM delivered_sales GROUP BY ALL)
JOIN customer_lines USING (customer_id)
WINDOW highest_first AS (PARTITION BY month_key ORDER BY revenue DESC)
QUALIFY revenue_rank <= 5
