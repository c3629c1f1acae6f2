-- The two readings of delivered lines, and the loaded tables with real dates and exact amounts.
WITH delivered AS NOT MATERIALIZED (
    SELECT 'customer_text' AS source_table, * FROM customer_text
    UNION ALL SELECT 'order_text', * FROM order_text
    UNION ALL SELECT 'order_item_text', * FROM order_item_text
    UNION ALL SELECT 'crime_text', * FROM crime_text
    UNION ALL SELECT 'catalog_text', * FROM catalog_text
), plain_lines AS NOT MATERIALIZED (
    SELECT *,
           list_transform(f, lambda x: if(x SIMILAR TO '[+-]?[0-9]+', try_cast(x AS BIGINT), NULL)) AS ids,
           list_transform(
               f, lambda x: if(x SIMILAR TO '[+-]?[0-9]{1,9}(\.[0-9]{1,2})?', try_cast(x AS DECIMAL(18, 2)), NULL)
           ) AS amounts
    FROM (SELECT *, string_split(rtrim(raw_line, ','), ',') AS f FROM delivered)
), retail_lines AS NOT MATERIALIZED (
    SELECT *, NOT is_short AND bad_column IS NULL AS well_formed
    FROM (
        SELECT *,
               len(f) < CASE source_table WHEN 'customer_text' THEN 9 WHEN 'order_text' THEN 4 ELSE 6 END AS is_short,
               CASE WHEN is_short THEN NULL
                    WHEN source_table = 'customer_text' THEN CASE WHEN ids[1] IS NULL THEN 'customer_id' END
                    WHEN source_table = 'order_text' THEN
                        CASE WHEN ids[1] IS NULL THEN 'order_id' WHEN ids[3] IS NULL THEN 'order_customer_id' END
                    WHEN ids[1] IS NULL THEN 'order_item_id'
                    WHEN ids[2] IS NULL THEN 'order_item_order_id'
                    WHEN ids[3] IS NULL THEN 'order_item_product_id'
                    WHEN try_cast(ids[4] AS INT) IS NULL THEN 'order_item_quantity'
                    WHEN amounts[5] IS NULL THEN 'order_item_subtotal'
                    WHEN amounts[6] IS NULL THEN 'order_item_product_price'
               END AS bad_column
        FROM plain_lines
        WHERE source_table IN ('customer_text', 'order_text', 'order_item_text')
    )
), customer_lines AS (
    SELECT ids[1] AS customer_id, f[2] AS customer_fname, f[3] AS customer_lname
    FROM retail_lines WHERE source_table = 'customer_text' AND well_formed
), order_lines AS (
    SELECT line_id, ids[1] AS order_id, f[2] AS order_date, ids[3] AS order_customer_id, f[4] AS order_status
    FROM retail_lines WHERE source_table = 'order_text' AND well_formed
), item_lines AS (
    SELECT line_id, ids[1] AS order_item_id, ids[2] AS order_item_order_id, ids[3] AS order_item_product_id,
           try_cast(ids[4] AS INT) AS order_item_quantity,
           amounts[5] AS order_item_subtotal, amounts[6] AS order_item_product_price
    FROM retail_lines WHERE source_table = 'order_item_text' AND well_formed
), delivered_sales AS (
    SELECT order_date, order_date[1:4] || order_date[6:7] AS month_key, order_customer_id AS customer_id,
           order_item_subtotal AS amount
    FROM order_lines JOIN item_lines ON order_id = order_item_order_id
), quoted_lines AS NOT MATERIALIZED (
    SELECT *,
           list_transform(f, lambda x: if(x SIMILAR TO '[+-]?[0-9]+', try_cast(x AS BIGINT), NULL)) AS ids,
           list_transform(f, lambda x: if(
               x SIMILAR TO '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:[0-5]\d [AP]M' AND x[7:10] <> '0000',
               try_strptime(x, '%m/%d/%Y %I:%M:%S %p'), NULL
           )) AS times
    FROM (
        SELECT *, list_transform(
                   regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                   lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
               ) AS f
        FROM delivered
        WHERE (raw_line || ',') SIMILAR TO '(("([^"]|"")*"|[^,"]*),)+'
    )
), quoted_customers AS (
    SELECT * FROM quoted_lines WHERE source_table = 'customer_text' AND len(f) = 9 AND ids[1] IS NOT NULL
), quoted_crimes AS (
    SELECT *, string_split(raw_line, ',')[3] = 'Date' AS is_header
    FROM quoted_lines WHERE source_table = 'crime_text' AND len(f) = 14 AND ids[1] IS NOT NULL
), items AS NOT MATERIALIZED (
    SELECT order_item_id, order_item_order_id AS order_id, order_item_product_id AS product_id,
           order_item_quantity AS quantity, order_item_subtotal::DECIMAL(18, 2) AS amount
    FROM retail_order_items
), all_orders AS (
    SELECT order_id, order_date, order_status, order_customer_id AS customer_id, amount, item_count,
           order_date[1:4] || order_date[6:7] AS cut_key,
           if(order_date[1:10] SIMILAR TO '\d{4}-\d\d-\d\d' AND order_date[1:4] <> '0000',
              try_cast(order_date[1:10] AS DATE), NULL) AS order_day,
           if(order_day IS NOT NULL, cut_key, NULL) AS month_key
    FROM retail_orders
    LEFT JOIN (SELECT order_id, sum(amount) AS amount, count(*) AS item_count FROM items GROUP BY ALL) USING (order_id)
), dated_orders AS (
    SELECT * FROM all_orders WHERE order_day IS NOT NULL
), cut_month_revenue AS (
    SELECT cut_key AS month_key, customer_id, sum(amount) AS revenue
    FROM all_orders WHERE item_count > 0 GROUP BY ALL
), ranked_customers AS (
    SELECT month_key, customer_id, revenue, customer_fname, customer_lname,
           (rank() OVER highest_first)::INT AS revenue_rank,
           (dense_rank() OVER highest_first)::INT AS revenue_dense_rank
    FROM cut_month_revenue JOIN retail_customers USING (customer_id)
    WINDOW highest_first AS (PARTITION BY month_key ORDER BY revenue DESC)
), catalogue AS (
    SELECT product_id, product_name, product_category_id, category_id, category_name,
           category_department_id AS department_id
    FROM retail_products
    LEFT JOIN retail_categories
        ON category_id = if(product_category_id SIMILAR TO '[0-9]+', try_cast(product_category_id AS BIGINT), NULL)
), all_crimes AS (
    SELECT *, primary_type AS crime_type, crime_date[7:10] || crime_date[1:2] AS month_key,
           if(crime_date SIMILAR TO '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:[0-5]\d [AP]M' AND crime_date[7:10] <> '0000',
              try_strptime(crime_date, '%m/%d/%Y %I:%M:%S %p'), NULL) AS occurred_at
    FROM crimes
), timed_crimes AS (
    SELECT * FROM all_crimes WHERE occurred_at IS NOT NULL
)
