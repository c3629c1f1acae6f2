WITH days AS (
    SELECT customer_id, order_day, count(*) AS orders,
           order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
    FROM dated_orders GROUP BY customer_id, order_day
)
SELECT customer_id, min(order_day) AS first_day, max(order_day) AS last_day, sum(orders)::BIGINT AS order_count
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY order_day) AS spell FROM days)
GROUP BY customer_id, spell
