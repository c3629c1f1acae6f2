SELECT month_key, order_status, count(*) AS order_count, count(*) FILTER (item_count IS NULL) AS empty_orders,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY month_key) AS order_share
FROM dated_orders
GROUP BY month_key, order_status
