WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM items)
)
SELECT a.product_id, b.product_id AS other_product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS pair_rank,
       count(*) AS together_count, count(*) / a.holding AS confidence,
       count(*) / a.holding * (SELECT count(DISTINCT order_id) FROM items) / b.holding AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.holding, b.product_id, b.holding
QUALIFY pair_rank <= 5
