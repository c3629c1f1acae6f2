SELECT customer_id, days_inactive, order_count, revenue::DOUBLE AS total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY days_inactive DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INT AS days_inactive,
           count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
    FROM dated_orders GROUP BY customer_id
)
