WITH winners AS (
    SELECT * EXCLUDE (line_id) FROM order_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
)
SELECT w.*,
       CASE WHEN o.order_id IS NULL THEN 'inserted'
            WHEN o.order_date = w.order_date AND o.order_customer_id = w.order_customer_id
                 AND o.order_status = w.order_status THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM winners w LEFT JOIN retail_orders o ON o.order_id = w.order_id
UNION ALL
SELECT *, 'unchanged' FROM retail_orders ANTI JOIN winners USING (order_id)
