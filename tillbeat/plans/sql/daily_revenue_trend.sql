SELECT order_day, count(order_id) AS order_count, sum(coalesce(amount, 0))::DOUBLE AS revenue,
       (sum(sum(coalesce(amount, 0))) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day))::DOUBLE
           AS month_to_date,
       (sum(sum(coalesce(amount, 0))) OVER (ORDER BY order_day ROWS 6 PRECEDING))::DOUBLE AS trailing_week
FROM (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
      FROM dated_orders)
LEFT JOIN dated_orders USING (order_day)
GROUP BY order_day
