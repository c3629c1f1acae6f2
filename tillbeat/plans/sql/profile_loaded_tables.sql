WITH as_text AS (
    SELECT 'retail_customers' AS table_name, COLUMNS(*)::VARCHAR FROM retail_customers
    UNION ALL BY NAME SELECT 'retail_orders' AS table_name, COLUMNS(*)::VARCHAR FROM retail_orders
    UNION ALL BY NAME SELECT 'retail_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM retail_order_items
    UNION ALL BY NAME SELECT 'retail_products' AS table_name, COLUMNS(*)::VARCHAR FROM retail_products
    UNION ALL BY NAME SELECT 'retail_categories' AS table_name, COLUMNS(*)::VARCHAR FROM retail_categories
    UNION ALL BY NAME SELECT 'retail_departments' AS table_name, COLUMNS(*)::VARCHAR FROM retail_departments
    UNION ALL BY NAME SELECT 'crimes' AS table_name, COLUMNS(*)::VARCHAR FROM crimes
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns WHERE starts_with(table_name, 'retail_') OR table_name = 'crimes'
), sizes AS (
    SELECT table_name, count(*) AS size FROM as_text GROUP BY ALL
), counted AS (
    SELECT table_name, column_name, if(is_text OR cell NOT IN ('-0.0', '-nan'), cell, cell[2:]) AS value, count(*) AS n
    FROM (FROM as_text UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))))
    JOIN declared USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(size, 0) AS row_count,
       (coalesce(size, 0) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(n) AS distinct_count, coalesce(max(n), 0) AS top_count,
       if(is_text, coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM declared LEFT JOIN sizes USING (table_name) LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text, size
