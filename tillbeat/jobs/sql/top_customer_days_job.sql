SELECT month_number AS month_key, customer_id, revenue::DOUBLE AS total_revenue,
       (dense_rank() OVER (PARTITION BY month_number ORDER BY revenue DESC))::INT AS revenue_dense_rank
FROM (
    SELECT if(month_key SIMILAR TO '[0-9]{6}', try_cast(month_key AS INT), NULL) AS month_number,
           order_date, customer_id, sum(amount) AS revenue
    FROM delivered_sales
    GROUP BY ALL
)
QUALIFY revenue_dense_rank <= 5
