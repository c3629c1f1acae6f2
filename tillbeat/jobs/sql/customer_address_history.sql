WITH records AS (
    SELECT customer_id, NULL::BIGINT AS line_id,
           list_transform([customer_street, customer_city, customer_state, customer_zipcode],
                          lambda x: nullif(x, '')) AS a
    FROM retail_customers
    UNION ALL
    SELECT ids[1], line_id, f[6:9] FROM quoted_customers
), versions AS (
    SELECT * FROM records
    QUALIFY a IS DISTINCT FROM lag(a) OVER (PARTITION BY customer_id ORDER BY line_id NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no,
       a[1] AS customer_street, a[2] AS customer_city, a[3] AS customer_state, a[4] AS customer_zipcode,
       line_id AS from_line_id, lead(line_id) OVER in_order AS to_line_id
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY line_id NULLS FIRST)
