SELECT grain, month_key, department_id, category_id, department_name, revenue, units
FROM (
    SELECT CASE grouping(department_id, category_id) WHEN 0 THEN 'category' WHEN 1 THEN 'department' ELSE 'month' END
               AS grain,
           month_key, department_id, category_id, sum(items.amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
    FROM items JOIN dated_orders USING (order_id) LEFT JOIN catalogue USING (product_id)
    GROUP BY month_key, ROLLUP (department_id, category_id)
)
LEFT JOIN retail_departments USING (department_id)
