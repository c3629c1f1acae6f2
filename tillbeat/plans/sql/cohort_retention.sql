WITH firsts AS (
    SELECT customer_id, min(order_day) AS first_day, min(month_key) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_key)) AS cohort_size
    FROM dated_orders GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', first_day, order_day)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated_orders JOIN firsts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
