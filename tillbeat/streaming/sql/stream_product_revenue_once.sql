SELECT product_id, product_name, count(*) AS item_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM items) LEFT JOIN retail_products USING (product_id)
GROUP BY ALL
