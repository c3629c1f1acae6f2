SELECT concat_ws(',', customer_fname, customer_lname, month_key, revenue) AS report_line
FROM (
    SELECT month_key, customer_id, sum(amount) AS revenue
    FROM delivered_sales
    WHERE length(order_date) >= 7
    GROUP BY month_key, customer_id
    QUALIFY dense_rank() OVER (PARTITION BY month_key ORDER BY revenue DESC) <= 5
)
JOIN customer_lines USING (customer_id)
