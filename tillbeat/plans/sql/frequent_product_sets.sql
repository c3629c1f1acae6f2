WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM items
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM items
), grown(ids, order_id) AS (
    SELECT DISTINCT []::BIGINT[], order_id FROM contents
    UNION ALL
    SELECT list_append(ids, product_id), order_id
    FROM grown JOIN contents USING (order_id)
    WHERE len(ids) = 0 OR product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (SELECT greatest(5, n / 500) FROM baskets)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM grown
WHERE len(ids) > 0
GROUP BY ids
