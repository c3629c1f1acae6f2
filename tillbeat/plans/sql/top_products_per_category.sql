SELECT month_key, category_id, product_id, product_name, sum(quantity)::BIGINT AS units,
       (rank() OVER most_first)::INT AS units_rank, (dense_rank() OVER most_first)::INT AS units_dense_rank
FROM items JOIN dated_orders USING (order_id) JOIN catalogue USING (product_id)
WHERE category_id IS NOT NULL
GROUP BY month_key, category_id, product_id, product_name
WINDOW most_first AS (PARTITION BY month_key, category_id ORDER BY sum(quantity) DESC)
QUALIFY units_dense_rank <= 5
