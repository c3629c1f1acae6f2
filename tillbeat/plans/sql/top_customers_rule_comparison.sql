WITH daily AS (
    SELECT cut_key, customer_id, sum(amount) AS revenue,
           dense_rank() OVER (PARTITION BY cut_key ORDER BY sum(amount) DESC) <= 5 AS by_date
    FROM all_orders WHERE item_count > 0 GROUP BY cut_key, order_date, customer_id
), monthly AS (
    SELECT cut_key AS month_key, customer_id, sum(revenue) AS revenue, bool_or(by_date) AS by_date,
           customer_id IN (SELECT customer_id FROM retail_customers) AS known
    FROM daily GROUP BY cut_key, customer_id
)
SELECT month_key, customer_id, revenue::DOUBLE AS total_revenue,
       known AND rank() OVER (PARTITION BY month_key, known ORDER BY revenue DESC) <= 5 AS by_rank,
       known AND dense_rank() OVER (PARTITION BY month_key ORDER BY revenue DESC) <= 5 AS by_dense,
       by_date
FROM monthly
QUALIFY by_rank OR by_dense OR by_date
