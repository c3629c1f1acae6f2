SELECT 'inactive_customers' AS report_name, count(*) AS row_count, count(*) AS control_total
FROM retail_customers ANTI JOIN retail_orders ON customer_id = order_customer_id
UNION ALL
SELECT 'monthly_crimes', count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM all_crimes GROUP BY month_key, crime_type)
UNION ALL
SELECT 'residence_crimes', count(*), coalesce(sum(n), 0)::BIGINT
FROM (
    SELECT count(*) AS n FROM crimes
    WHERE location_description = 'RESIDENCE' AND primary_type IS NOT NULL
    GROUP BY primary_type ORDER BY n DESC LIMIT 3
)
UNION ALL
SELECT 'top_customers', count(*), coalesce(sum(revenue) * 100, 0)::BIGINT FROM ranked_customers WHERE revenue_rank <= 5
