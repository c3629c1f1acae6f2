SELECT source_table, cut_key, if(cut_key SIMILAR TO '[0-9]{6}', try_cast(cut_key AS INT), NULL) AS month_number,
       count(*) AS row_count, count(*) FILTER (is_bad) AS bad_date_count
FROM (
    SELECT 'retail_orders' AS source_table, cut_key, order_day IS NULL AS is_bad FROM all_orders
    UNION ALL
    SELECT 'crimes', month_key, occurred_at IS NULL FROM all_crimes
)
GROUP BY ALL
