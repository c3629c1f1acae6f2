SELECT line_id, order_id,
       coalesce(lag(l.order_status) OVER (PARTITION BY order_id ORDER BY line_id), o.order_status) AS old_status,
       l.order_status AS new_status
FROM order_lines l LEFT JOIN retail_orders o USING (order_id)
QUALIFY old_status IS DISTINCT FROM new_status
