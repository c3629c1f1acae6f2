WITH sent AS (
    SELECT * REPLACE (
        order_item_subtotal::DOUBLE AS order_item_subtotal, order_item_product_price::DOUBLE AS order_item_product_price
    )
    FROM item_lines
), kept AS (
    SELECT DISTINCT *, false AS is_new FROM retail_order_items
    UNION ALL
    SELECT * EXCLUDE (line_id), true FROM sent ANTI JOIN retail_order_items USING (order_item_id)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_item_id)
)
SELECT k.*, count(*) FILTER (
    s.order_item_order_id <> k.order_item_order_id OR s.order_item_product_id <> k.order_item_product_id
    OR s.order_item_quantity <> k.order_item_quantity
    OR round(s.order_item_subtotal * 100) <> round(k.order_item_subtotal * 100)
    OR round(s.order_item_product_price * 100) <> round(k.order_item_product_price * 100)
) AS conflicting_lines
FROM kept k LEFT JOIN sent s ON s.order_item_id = k.order_item_id
GROUP BY ALL
