WITH folded AS (
    SELECT customer_id, list_transform(
               [customer_fname, customer_lname, customer_zipcode],
               lambda x: nullif(translate(trim(x, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
           ) AS f
    FROM retail_customers
), named AS (
    SELECT customer_id, f[1] || ' ' || f[2] AS name, f[3] AS zipcode FROM folded
), pairs AS (
    SELECT a.customer_id, b.customer_id AS other_customer_id, a.name AS x, b.name AS y
    FROM named a JOIN named b ON a.zipcode = b.zipcode AND a.customer_id < b.customer_id
    WHERE abs(length(a.name) - length(b.name)) <= 1
)
-- The built-in edit distance counts bytes, so the names are compared around their first differing character.
SELECT customer_id, other_customer_id, (x <> y)::INT AS name_distance
FROM (SELECT *, list_filter(range(1, length(x) + 2), lambda i: x[i] <> y[i])[1] AS cut FROM pairs)
WHERE x = y OR substr(x, cut + 1) IN (substr(y, cut + 1), substr(y, cut)) OR substr(x, cut) = substr(y, cut + 1)
