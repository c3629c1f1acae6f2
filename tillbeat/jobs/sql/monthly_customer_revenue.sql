SELECT cut_key AS month_key, customer_id, sum(amount)::DOUBLE AS total_revenue, count(*) AS order_count,
       sum(item_count)::BIGINT AS item_count
FROM all_orders
WHERE item_count > 0
GROUP BY cut_key, customer_id
