WITH sold AS (SELECT DISTINCT month_key, product_id FROM items JOIN dated_orders USING (order_id))
SELECT m.month_key, p.product_id, p.product_name,
       (SELECT max(s.month_key) FROM sold s WHERE s.product_id = p.product_id AND s.month_key < m.month_key)
           AS last_sold_month
FROM (SELECT DISTINCT month_key FROM dated_orders) m, retail_products p
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.product_id = p.product_id AND s.month_key = m.month_key)
