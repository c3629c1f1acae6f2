SELECT ids[1] AS product_id, f[2] AS product_category_id, f[3] AS product_name, f[4] AS product_description,
       try_cast(f[5] AS FLOAT) AS product_price, f[6] AS product_image
FROM plain_lines
WHERE source_table = 'catalog_text' AND file_name = 'products.txt'
  AND len(f) >= 6 AND ids[1] IS NOT NULL AND amounts[5] IS NOT NULL
