WITH monthly AS (
    SELECT date_trunc('month', order_day) AS month_start, customer_id, sum(amount) AS amount
    FROM dated_orders WHERE item_count > 0 GROUP BY ALL
), compared AS (
    SELECT month_start, amount, previous, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM monthly
    FULL JOIN (SELECT month_start + INTERVAL 1 MONTH AS month_start, customer_id, amount AS previous FROM monthly)
        USING (month_start, customer_id)
)
SELECT strftime(month_start, '%Y%m') AS month_key,
       coalesce(sum(previous), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(amount) FILTER (is_first), 0)::DOUBLE AS from_new,
       coalesce(sum(amount) FILTER (previous IS NULL AND NOT is_first), 0)::DOUBLE AS from_returning,
       coalesce(sum(amount - previous) FILTER (amount > previous), 0)::DOUBLE AS from_growing,
       coalesce(sum(amount - previous) FILTER (amount < previous), 0)::DOUBLE AS from_shrinking,
       coalesce(sum(-previous) FILTER (amount IS NULL), 0)::DOUBLE AS from_absent,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM compared
WHERE month_start <= (SELECT max(month_start) FROM monthly)
GROUP BY month_start
