WITH crime_lines AS (
    SELECT f FROM plain_lines WHERE source_table = 'crime_text'
), bad_lines AS (
    SELECT source_table FROM retail_lines WHERE NOT well_formed
), daily AS (
    SELECT if(month_key SIMILAR TO '[0-9]{6}', month_key, NULL) AS month, order_date, customer_id,
           sum(amount) AS revenue
    FROM delivered_sales GROUP BY ALL
)
SELECT 'inactive_customers' AS report_name,
       (SELECT count(*) FROM bad_lines WHERE source_table <> 'order_item_text') AS rejected_lines,
       count(*) AS row_count, count(*) AS control_total
FROM customer_lines ANTI JOIN order_lines ON customer_id = order_customer_id
UNION ALL
SELECT 'monthly_crimes', (SELECT count(*) FROM crime_lines WHERE len(f) < 6), count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM crime_lines WHERE len(f) >= 6 AND f[3] <> 'Date' GROUP BY f[3][7:10] || f[3][1:2], f[6])
UNION ALL
SELECT 'residence_crimes', (SELECT count(*) FROM crime_lines WHERE len(f) < 8), count(*), coalesce(sum(n), 0)::BIGINT
FROM (
    SELECT count(*) AS n FROM crime_lines WHERE f[8] = 'RESIDENCE' AND f[6] <> 'Primary Type'
    GROUP BY f[6] ORDER BY n DESC LIMIT 3
)
UNION ALL
SELECT 'top_customer_days', (SELECT count(*) FROM bad_lines WHERE source_table <> 'customer_text'),
       count(*), coalesce(sum(revenue) * 100, 0)::BIGINT
FROM (SELECT revenue FROM daily QUALIFY dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) <= 5)
