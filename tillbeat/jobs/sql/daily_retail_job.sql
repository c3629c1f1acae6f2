WITH known AS (
    SELECT false AS merged, customer_id FROM retail_customers
    UNION SELECT true, customer_id FROM retail_customers
    UNION SELECT true, ids[1] FROM quoted_customers
), heads AS (
    SELECT false AS merged, * FROM retail_orders
    UNION ALL
    SELECT true, * EXCLUDE (line_id) FROM (SELECT * FROM order_lines UNION ALL SELECT NULL, * FROM retail_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC NULLS LAST) = 1
), sold AS (
    SELECT DISTINCT false AS merged, order_item_id, order_id, amount FROM items
    UNION ALL
    SELECT true, order_item_id, order_id, amount
    FROM (
        SELECT NULL AS line_id, order_item_id, order_id, amount FROM items
        UNION ALL SELECT line_id, order_item_id, order_item_order_id, order_item_subtotal FROM item_lines
    )
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY line_id NULLS FIRST) = 1
), monthly AS (
    SELECT merged, order_date[1:4] || order_date[6:7] AS month_key, order_customer_id AS customer_id,
           sum(amount) AS revenue
    FROM heads JOIN sold USING (merged, order_id) GROUP BY ALL
), listed AS (
    SELECT 'top_customers' AS report_name, merged, month_key, customer_id, revenue::DOUBLE AS total
    FROM monthly JOIN known USING (merged, customer_id)
    QUALIFY rank() OVER (PARTITION BY merged, month_key ORDER BY revenue DESC) <= 5
    UNION ALL
    SELECT 'inactive_customers', known.merged, NULL, customer_id, NULL
    FROM known ANTI JOIN heads ON heads.merged = known.merged AND order_customer_id = customer_id
)
SELECT report_name, month_key, customer_id, bool_or(NOT merged) AS listed_before, bool_or(merged) AS listed_after,
       max(total) FILTER (NOT merged) AS revenue_before, max(total) FILTER (merged) AS revenue_after
FROM listed GROUP BY ALL
