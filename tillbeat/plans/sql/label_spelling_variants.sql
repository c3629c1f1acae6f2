WITH labels(column_name, spelling) AS (
    SELECT 'order_status', order_status FROM retail_orders
    UNION ALL SELECT 'customer_state', customer_state FROM retail_customers
    UNION ALL SELECT 'customer_city', customer_city FROM retail_customers
    UNION ALL SELECT 'primary_type', primary_type FROM crimes
    UNION ALL SELECT 'location_description', location_description FROM crimes
)
SELECT column_name, spelling, count(*) AS row_count,
       first(spelling) OVER commonest_first AS usual_spelling, first(count(*)) OVER commonest_first AS usual_count
FROM labels
WHERE trim(spelling, ' ') <> ''
GROUP BY column_name, spelling
WINDOW commonest_first AS (
    PARTITION BY column_name, translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling
