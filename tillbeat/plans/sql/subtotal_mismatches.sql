SELECT DISTINCT order_item_id, order_item_order_id AS order_id, stated::DOUBLE AS subtotal,
       expected::DOUBLE AS expected_subtotal, (stated - expected)::DOUBLE AS difference
FROM (
    SELECT *, order_item_subtotal::DECIMAL(24, 2) AS stated,
           order_item_product_price::DECIMAL(24, 2) * order_item_quantity AS expected
    FROM retail_order_items
)
WHERE stated <> expected
