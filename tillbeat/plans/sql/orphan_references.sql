SELECT reference_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'order_customer_id' AS reference_name, order_customer_id::VARCHAR AS missing_key
    FROM retail_orders ANTI JOIN retail_customers ON order_customer_id = customer_id
    UNION ALL
    SELECT 'order_item_order_id', order_id::VARCHAR FROM items ANTI JOIN retail_orders USING (order_id)
    UNION ALL
    SELECT 'order_item_product_id', product_id::VARCHAR FROM items ANTI JOIN retail_products USING (product_id)
    UNION ALL
    SELECT 'product_category_id', product_category_id FROM catalogue WHERE category_id IS NULL
    UNION ALL
    SELECT 'category_department_id', category_department_id::VARCHAR
    FROM retail_categories ANTI JOIN retail_departments ON category_department_id = department_id
)
GROUP BY ALL
