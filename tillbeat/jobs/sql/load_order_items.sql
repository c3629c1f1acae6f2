SELECT * EXCLUDE (line_id) REPLACE (
    order_item_subtotal::DOUBLE AS order_item_subtotal, order_item_product_price::DOUBLE AS order_item_product_price
)
FROM item_lines
