WITH lines AS (
    SELECT DISTINCT items.*, customer_id, order_day FROM items JOIN dated_orders USING (order_id)
)
SELECT r.order_item_id, r.order_id, r.customer_id, r.product_id, r.order_day AS return_day,
       r.amount::DOUBLE AS subtotal, p.order_day AS purchase_day, (r.order_day - p.order_day)::INT AS days_kept
FROM (SELECT * FROM lines WHERE quantity < 0) r
ASOF LEFT JOIN (SELECT * FROM lines WHERE quantity > 0) p
    ON r.customer_id = p.customer_id AND r.product_id = p.product_id AND r.order_day >= p.order_day
