WITH top AS (
    SELECT month_key, min(year(order_day) * 12 + month(order_day)) AS month_no, customer_id, sum(amount) AS revenue
    FROM dated_orders WHERE item_count > 0 GROUP BY month_key, customer_id
    QUALIFY dense_rank() OVER (PARTITION BY month_key ORDER BY revenue DESC) <= 5
)
SELECT customer_id, min(month_key) AS first_month, max(month_key) AS last_month, count(*)::INT AS month_count,
       sum(revenue)::DOUBLE AS streak_revenue
FROM (SELECT *, month_no - row_number() OVER (PARTITION BY customer_id ORDER BY month_no) AS run FROM top)
GROUP BY customer_id, run
